-- Distinct active senders and recipients per day.
SELECT CAST(transaction_dt AS DATE) AS date_update, COUNT(DISTINCT account_number_from) AS senders,
       COUNT(DISTINCT account_number_to) AS recipients, COUNT(*) AS transactions
FROM transfers WHERE transaction_dt IS NOT NULL AND status = 'done'
      AND regexp_full_match(account_number_from, '\s*[0-9]{1,20}\s*') AND regexp_matches(account_number_from, '[1-9]')
      AND regexp_full_match(account_number_to, '\s*[0-9]{1,20}\s*') AND regexp_matches(account_number_to, '[1-9]')
GROUP BY 1
