-- Per arrival day: the transaction load's cursor, rows landed, appended and skipped.
WITH a AS (
    SELECT *, CAST(landed_at AS DATE) AS arrival_date FROM transfers
    WHERE operation_id IS NOT NULL AND transaction_dt IS NOT NULL
      AND coalesce(length(operation_id) <= 100, true) AND coalesce(length(account_number_from) <= 20, true)
      AND coalesce(length(account_number_to) <= 20, true) AND coalesce(length(currency_code) <= 3, true)
      AND coalesce(length(country) <= 40, true) AND coalesce(length(status) <= 12, true)
      AND coalesce(length(transaction_type) <= 20, true)
),
m AS (SELECT arrival_date, MAX(transaction_dt) AS day_max FROM a GROUP BY 1),
c AS (SELECT arrival_date, day_max,
             MAX(day_max) OVER (ORDER BY arrival_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS cursor_before
      FROM m)
SELECT c.arrival_date, ANY_VALUE(c.cursor_before) AS cursor_before, COUNT(*) AS rows_landed,
       COUNT(*) FILTER (WHERE c.cursor_before IS NULL OR a.transaction_dt > c.cursor_before) AS rows_appended,
       COUNT(*) FILTER (WHERE a.transaction_dt <= c.cursor_before) AS rows_skipped,
       greatest(ANY_VALUE(c.cursor_before), ANY_VALUE(c.day_max)) AS cursor_after
FROM a JOIN c USING (arrival_date)
GROUP BY 1
