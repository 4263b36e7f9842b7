-- Currency codes seen on valid transactions from the base country.
SELECT currency_code, country, COUNT(*) AS transactions
FROM transfers
WHERE transaction_dt IS NOT NULL AND status = 'done'
      AND regexp_full_match(account_number_from, '\s*[0-9]{1,20}\s*') AND regexp_matches(account_number_from, '[1-9]')
      AND regexp_full_match(account_number_to, '\s*[0-9]{1,20}\s*') AND regexp_matches(account_number_to, '[1-9]')
  AND country = 'usa'
GROUP BY 1, 2
