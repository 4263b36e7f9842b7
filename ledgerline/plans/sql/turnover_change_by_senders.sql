-- Weekly change in dollar turnover by new, returned, kept and stopped senders.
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
    SELECT CAST(t.transaction_dt AS DATE) AS date_update, t.currency_code, t.operation_id, t.account_number_from, t.account_number_to, t.country, t.transaction_type, t.amount,
           CASE WHEN t.currency_code IN (SELECT currency_code FROM base) THEN t.amount ELSE t.amount * q.rate END AS amount_converted
    FROM trans t
    LEFT JOIN q ON q.rn = 1 AND q.currency_code = t.currency_code AND q.d = CAST(t.transaction_dt AS DATE)
),
active AS (
    SELECT account_number_from AS sender, CAST(date_trunc('week', date_update) AS DATE) AS week, COALESCE(SUM(amount_converted), 0) AS usd
    FROM joined GROUP BY 1, 2
),
starts AS (SELECT sender, MIN(week) AS first_week FROM active GROUP BY 1),
steps AS (
    SELECT COALESCE(c.week, p.week + 7) AS week_start, COALESCE(c.sender, p.sender) AS sender,
           c.sender IS NOT NULL AS now, p.sender IS NOT NULL AS before, COALESCE(p.usd, 0) AS prev, COALESCE(c.usd, 0) AS cur
    FROM active c FULL JOIN active p ON p.sender = c.sender AND p.week + 7 = c.week
)
SELECT week_start,
       CASE WHEN now AND before THEN 'kept' WHEN before THEN 'stopped' WHEN week_start = first_week THEN 'new' ELSE 'returned' END AS sender_group,
       COUNT(*) AS senders, SUM(prev) AS usd_prev, SUM(cur) AS usd_cur, SUM(cur) - SUM(prev) AS usd_change
FROM steps JOIN starts USING (sender)
WHERE week_start <= (SELECT MAX(week) FROM active)
GROUP BY 1, 2
