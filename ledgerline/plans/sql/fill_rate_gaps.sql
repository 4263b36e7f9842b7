-- Days and currencies without a usable quote, converted at the last known rate.
WITH trans AS (
    SELECT * FROM transfers
    WHERE transaction_dt IS NOT NULL AND status = 'done'
      AND regexp_full_match(account_number_from, '\s*[0-9]{1,20}\s*') AND regexp_matches(account_number_from, '[1-9]')
      AND regexp_full_match(account_number_to, '\s*[0-9]{1,20}\s*') AND regexp_matches(account_number_to, '[1-9]')
),
base AS (SELECT DISTINCT currency_code FROM trans WHERE country = 'usa' AND currency_code IS NOT NULL),
q AS (
    SELECT *, CAST(date_update AS DATE) AS d FROM fx_quotes
    WHERE currency_code IS NOT NULL AND date_update IS NOT NULL
      AND currency_code_with IN (SELECT currency_code FROM base)
),
chosen AS (
    SELECT currency_code, d, currency_code_div AS rate FROM q
    QUALIFY row_number() OVER (PARTITION BY currency_code, d
                               ORDER BY date_update DESC, currency_code_with DESC, currency_code_div DESC NULLS LAST) = 1
),
days AS (
    SELECT CAST(transaction_dt AS DATE) AS d, currency_code, COUNT(*) AS transactions, SUM(amount) AS amount
    FROM trans WHERE currency_code IS NOT NULL AND currency_code NOT IN (SELECT currency_code FROM base)
    GROUP BY 1, 2
),
gaps AS (SELECT days.* FROM days LEFT JOIN chosen USING (currency_code, d) WHERE chosen.rate IS NULL),
filled AS (
    SELECT g.*, q.currency_code_div AS rate, q.d AS rate_date
    FROM gaps g LEFT JOIN q ON q.currency_code = g.currency_code AND q.d <= g.d AND q.currency_code_div IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY g.currency_code, g.d
                               ORDER BY q.date_update DESC NULLS LAST, q.currency_code_with DESC, q.currency_code_div DESC) = 1
)
SELECT d AS date_update, currency_code, transactions, amount, rate, rate_date,
       CAST(d - rate_date AS INTEGER) AS days_old, amount * rate AS amount_usd
FROM filled
