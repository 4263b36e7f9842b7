-- Per transaction-file version: rows, rejects, time range and late rows.
WITH v AS (SELECT * FROM landing_objects WHERE regexp_full_match(regexp_extract(object_key, '([^/]*)$', 1), 'transactions_batch_[0-9]+\.csv')),
t AS (SELECT src_version, transaction_dt,
             NOT (operation_id IS NOT NULL AND transaction_dt IS NOT NULL
      AND coalesce(length(operation_id) <= 100, true) AND coalesce(length(account_number_from) <= 20, true)
      AND coalesce(length(account_number_to) <= 20, true) AND coalesce(length(currency_code) <= 3, true)
      AND coalesce(length(country) <= 40, true) AND coalesce(length(status) <= 12, true)
      AND coalesce(length(transaction_type) <= 20, true)) AS rejected
      FROM transfers)
SELECT v.version_id, v.object_key, v.last_modified, COUNT(t.src_version) AS rows,
       COUNT(*) FILTER (WHERE t.rejected) AS rows_rejected,
       MIN(t.transaction_dt) AS min_transaction_dt, MAX(t.transaction_dt) AS max_transaction_dt,
       COUNT(*) FILTER (WHERE CAST(t.transaction_dt AS DATE) <= CAST(v.last_modified AS DATE) - INTERVAL 2 DAY) AS late_rows,
       COUNT(t.src_version) = 0 AS header_only
FROM v LEFT JOIN t ON t.src_version = v.version_id GROUP BY 1, 2, 3
