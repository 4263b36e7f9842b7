-- Days and currencies whose valid non-base transactions have no matching quote.
WITH trans AS (SELECT * FROM transfers WHERE transaction_dt IS NOT NULL AND status = 'done'
      AND regexp_full_match(account_number_from, '\s*[0-9]{1,20}\s*') AND regexp_matches(account_number_from, '[1-9]')
      AND regexp_full_match(account_number_to, '\s*[0-9]{1,20}\s*') AND regexp_matches(account_number_to, '[1-9]')),
base AS (SELECT DISTINCT currency_code FROM trans WHERE country = 'usa' AND currency_code IS NOT NULL),
rates AS (SELECT DISTINCT currency_code, CAST(date_update AS DATE) AS d FROM fx_quotes
          WHERE currency_code IN (SELECT currency_code FROM base) OR currency_code_with IN (SELECT currency_code FROM base)),
t AS (SELECT CAST(transaction_dt AS DATE) AS d, currency_code, amount,
             coalesce(currency_code IN (SELECT currency_code FROM base), false) AS is_base,
             EXISTS (SELECT 1 FROM rates r WHERE r.currency_code = trans.currency_code AND r.d = CAST(trans.transaction_dt AS DATE)) AS has_quote
      FROM trans)
SELECT d AS date_update, currency_code,
       COUNT(*) FILTER (WHERE NOT is_base AND NOT has_quote) AS unconverted_transactions,
       SUM(amount) FILTER (WHERE NOT is_base AND NOT has_quote) AS unconverted_amount,
       COUNT(*) AS all_transactions
FROM t GROUP BY 1, 2 HAVING COUNT(*) FILTER (WHERE NOT is_base AND NOT has_quote) > 0
