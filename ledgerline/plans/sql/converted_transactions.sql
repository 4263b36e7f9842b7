-- Every valid transaction joined to each matching daily quote.
WITH trans AS (SELECT * FROM transfers WHERE transaction_dt IS NOT NULL AND status = 'done'
      AND regexp_full_match(account_number_from, '\s*[0-9]{1,20}\s*') AND regexp_matches(account_number_from, '[1-9]')
      AND regexp_full_match(account_number_to, '\s*[0-9]{1,20}\s*') AND regexp_matches(account_number_to, '[1-9]')),
base AS (SELECT DISTINCT currency_code FROM trans WHERE country = 'usa' AND currency_code IS NOT NULL),
rates AS (
    SELECT currency_code, currency_code_with, date_update, currency_code_div
    FROM fx_quotes
    WHERE currency_code IN (SELECT currency_code FROM base) OR currency_code_with IN (SELECT currency_code FROM base)
)
SELECT t.operation_id, t.account_number_from, t.currency_code, t.amount,
       CAST(t.transaction_dt AS DATE) AS transaction_day,
       r.currency_code_with AS quote_currency_with, r.date_update AS quote_date_update, r.currency_code_div AS rate,
       coalesce(t.currency_code IN (SELECT currency_code FROM base), false) AS is_base,
       CASE WHEN t.currency_code IN (SELECT currency_code FROM base) THEN t.amount ELSE t.amount * r.currency_code_div END AS amount_converted
FROM trans t
LEFT JOIN rates r ON r.currency_code = t.currency_code AND CAST(r.date_update AS DATE) = CAST(t.transaction_dt AS DATE)
