-- Accepted rows per arrival day and lag in days, with redelivered repeats.
WITH a AS (
    SELECT *,
           MIN(landed_at) OVER (PARTITION BY operation_id, account_number_from, account_number_to, currency_code,
                                country, status, transaction_type, amount, transaction_dt) AS first_landed_at
    FROM transfers
    WHERE operation_id IS NOT NULL AND transaction_dt IS NOT NULL
      AND coalesce(length(operation_id) <= 100, true) AND coalesce(length(account_number_from) <= 20, true)
      AND coalesce(length(account_number_to) <= 20, true) AND coalesce(length(currency_code) <= 3, true)
      AND coalesce(length(country) <= 40, true) AND coalesce(length(status) <= 12, true)
      AND coalesce(length(transaction_type) <= 20, true)
)
SELECT CAST(landed_at AS DATE) AS arrival_date,
       CAST(date_diff('day', CAST(transaction_dt AS DATE), CAST(landed_at AS DATE)) AS INTEGER) AS lag_days,
       COUNT(*) AS rows, COUNT(DISTINCT operation_id) AS operations,
       COUNT(*) FILTER (WHERE landed_at > first_landed_at) AS redelivered_rows
FROM a
GROUP BY 1, 2
