-- Each currency's share of the day's gross dollar turnover.
WITH g AS (
    WITH trans AS (
        SELECT *
        FROM transfers
        WHERE transaction_dt IS NOT NULL
          AND status = 'done'
          AND regexp_full_match(account_number_from, '\s*[0-9]{1,20}\s*')
          AND regexp_matches(account_number_from, '[1-9]')
          AND regexp_full_match(account_number_to, '\s*[0-9]{1,20}\s*')
          AND regexp_matches(account_number_to, '[1-9]')
    ),
    base AS (
        SELECT DISTINCT currency_code FROM trans WHERE country = 'usa' AND currency_code IS NOT NULL
    ),
    rates AS (
        SELECT CAST(date_update AS DATE) AS date_update, currency_code, currency_code_div
        FROM fx_quotes
        WHERE currency_code IN (SELECT currency_code FROM base)
           OR currency_code_with IN (SELECT currency_code FROM base)
    ),
    joined AS (
        SELECT CAST(t.transaction_dt AS DATE) AS date_update,
               t.currency_code,
               t.operation_id,
               t.account_number_from,
               CASE WHEN t.currency_code IN (SELECT currency_code FROM base) THEN t.amount
                    ELSE t.amount * r.currency_code_div END AS amount_converted
        FROM trans t
        LEFT JOIN rates r
          ON t.currency_code = r.currency_code AND CAST(t.transaction_dt AS DATE) = r.date_update
    ),
    agg AS (
        SELECT date_update, currency_code AS currency_from,
               SUM(amount_converted) AS amount_total,
               COUNT(operation_id) AS cnt_transactions,
               COUNT(DISTINCT account_number_from) AS senders,
               SUM(ABS(amount_converted)) AS amount_with_negative
        FROM joined
        GROUP BY 1, 2
    )
    SELECT date_update,
           currency_from,
           amount_total,
           CAST(cnt_transactions AS BIGINT) AS cnt_transactions,
           CAST((200 * cnt_transactions + senders) // (2 * senders) AS DOUBLE) / 100 AS avg_transactions_per_account,
           CAST(senders AS BIGINT) AS cnt_accounts_make_transactions,
           amount_with_negative
    FROM agg
),
d AS (SELECT date_update, SUM(amount_with_negative) AS day_gross FROM g GROUP BY 1)
SELECT g.date_update, g.currency_from, g.amount_with_negative, d.day_gross,
       CASE WHEN d.day_gross <> 0 THEN g.amount_with_negative / d.day_gross END AS share
FROM g JOIN d USING (date_update)
