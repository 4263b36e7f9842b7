-- Rows the daily load cursor drops when arrival days are loaded in order.
WITH a AS (SELECT *, CAST(landed_at AS DATE) AS arrival_date FROM transfers WHERE operation_id IS NOT NULL AND transaction_dt IS NOT NULL
      AND coalesce(length(operation_id) <= 100, true) AND coalesce(length(account_number_from) <= 20, true)
      AND coalesce(length(account_number_to) <= 20, true) AND coalesce(length(currency_code) <= 3, true)
      AND coalesce(length(country) <= 40, true) AND coalesce(length(status) <= 12, true)
      AND coalesce(length(transaction_type) <= 20, true)),
m AS (SELECT arrival_date, MAX(transaction_dt) AS day_max FROM a GROUP BY 1),
c AS (SELECT arrival_date, MAX(day_max) OVER (ORDER BY arrival_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS cursor_before FROM m)
SELECT a.arrival_date, CAST(a.transaction_dt AS DATE) AS event_date, COUNT(*) AS rows_skipped, COUNT(DISTINCT a.operation_id) AS operations_skipped
FROM a JOIN c USING (arrival_date) WHERE a.transaction_dt <= c.cursor_before GROUP BY 1, 2
