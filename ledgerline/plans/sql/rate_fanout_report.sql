-- Days and currencies where several quotes repeat each transaction.
WITH trans AS (SELECT * FROM transfers WHERE transaction_dt IS NOT NULL AND status = 'done'
      AND regexp_full_match(account_number_from, '\s*[0-9]{1,20}\s*') AND regexp_matches(account_number_from, '[1-9]')
      AND regexp_full_match(account_number_to, '\s*[0-9]{1,20}\s*') AND regexp_matches(account_number_to, '[1-9]')),
base AS (SELECT DISTINCT currency_code FROM trans WHERE country = 'usa' AND currency_code IS NOT NULL),
rates AS (SELECT currency_code, CAST(date_update AS DATE) AS d FROM fx_quotes
          WHERE currency_code IN (SELECT currency_code FROM base) OR currency_code_with IN (SELECT currency_code FROM base)),
k AS (SELECT currency_code, d, COUNT(*) AS matching_quotes FROM rates GROUP BY 1, 2),
n AS (SELECT CAST(transaction_dt AS DATE) AS d, currency_code, COUNT(*) AS transactions FROM trans WHERE currency_code IS NOT NULL GROUP BY 1, 2)
SELECT n.d AS date_update, n.currency_code, k.matching_quotes, n.transactions, n.transactions * k.matching_quotes AS joined_rows
FROM n JOIN k ON k.currency_code = n.currency_code AND k.d = n.d WHERE k.matching_quotes > 1
