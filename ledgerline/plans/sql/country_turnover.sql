-- Dollar turnover per day and servicing country, one quote per transaction.
WITH trans AS (
    SELECT * FROM transfers
    WHERE transaction_dt IS NOT NULL AND status = 'done'
      AND regexp_full_match(account_number_from, '\s*[0-9]{1,20}\s*') AND regexp_matches(account_number_from, '[1-9]')
      AND regexp_full_match(account_number_to, '\s*[0-9]{1,20}\s*') AND regexp_matches(account_number_to, '[1-9]')
),
base AS (SELECT DISTINCT currency_code FROM trans WHERE country = 'usa' AND currency_code IS NOT NULL),
q AS (
    SELECT currency_code, CAST(date_update AS DATE) AS d, currency_code_div AS rate,
           row_number() OVER (PARTITION BY currency_code, CAST(date_update AS DATE)
                              ORDER BY date_update DESC, currency_code_with DESC, currency_code_div DESC NULLS LAST) AS rn
    FROM fx_quotes
    WHERE currency_code IS NOT NULL AND date_update IS NOT NULL
      AND currency_code_with IN (SELECT currency_code FROM base)
),
joined AS (
    SELECT CAST(t.transaction_dt AS DATE) AS date_update, t.currency_code, t.operation_id, t.account_number_from, t.country, t.transaction_type, t.amount,
           CASE WHEN t.currency_code IN (SELECT currency_code FROM base) THEN t.amount ELSE t.amount * q.rate END AS amount_converted
    FROM trans t
    LEFT JOIN q ON q.rn = 1 AND q.currency_code = t.currency_code AND q.d = CAST(t.transaction_dt AS DATE)
)
SELECT date_update, country, COUNT(*) AS transactions, SUM(amount_converted) AS amount_usd,
       COUNT(*) FILTER (WHERE amount_converted IS NULL) AS unconverted
FROM joined GROUP BY 1, 2
