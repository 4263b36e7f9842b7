-- Day-over-day change of dollar turnover split into volume and rate effects.
WITH trans AS (SELECT * FROM transfers WHERE transaction_dt IS NOT NULL AND status = 'done'
      AND regexp_full_match(account_number_from, '\s*[0-9]{1,20}\s*') AND regexp_matches(account_number_from, '[1-9]')
      AND regexp_full_match(account_number_to, '\s*[0-9]{1,20}\s*') AND regexp_matches(account_number_to, '[1-9]')),
base AS (SELECT DISTINCT currency_code FROM trans WHERE country = 'usa' AND currency_code IS NOT NULL),
q AS (SELECT currency_code, CAST(date_update AS DATE) AS d, currency_code_div AS rate,
             row_number() OVER (PARTITION BY currency_code, CAST(date_update AS DATE)
                                ORDER BY date_update DESC, currency_code_with DESC, currency_code_div DESC NULLS LAST) AS rn
      FROM fx_quotes WHERE currency_code IS NOT NULL AND date_update IS NOT NULL
        AND currency_code_with IN (SELECT currency_code FROM base)),
a AS (SELECT CAST(transaction_dt AS DATE) AS d, currency_code, coalesce(SUM(amount), 0) AS amount
      FROM trans WHERE currency_code IS NOT NULL GROUP BY 1, 2),
r AS (SELECT a.*, CASE WHEN a.currency_code IN (SELECT currency_code FROM base) THEN 1.0 ELSE q.rate END AS rate
      FROM a LEFT JOIN q ON q.rn = 1 AND q.currency_code = a.currency_code AND q.d = a.d)
SELECT c.d AS date_update, c.currency_code, p.amount AS amount_prev, c.amount AS amount_cur,
       p.rate AS rate_prev, c.rate AS rate_cur, p.amount * p.rate AS usd_prev, c.amount * c.rate AS usd_cur,
       (c.amount - p.amount) * p.rate AS volume_effect, c.amount * (c.rate - p.rate) AS rate_effect
FROM r c JOIN r p ON p.currency_code = c.currency_code AND p.d = c.d - INTERVAL 1 DAY
WHERE c.rate IS NOT NULL AND p.rate IS NOT NULL
