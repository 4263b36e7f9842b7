-- Operation ids recorded more than once.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY operation_id ORDER BY transaction_dt DESC NULLS LAST, landed_at DESC NULLS LAST, src_version DESC NULLS LAST, account_number_from DESC NULLS LAST, account_number_to DESC NULLS LAST, currency_code DESC NULLS LAST, country DESC NULLS LAST, status DESC NULLS LAST, transaction_type DESC NULLS LAST, amount DESC NULLS LAST, src_file DESC NULLS LAST) AS rn FROM transfers WHERE operation_id IS NOT NULL),
d AS (SELECT operation_id, COUNT(*) AS distinct_rows FROM (SELECT DISTINCT operation_id, account_number_from, account_number_to, currency_code, country, status, transaction_type, amount, transaction_dt, src_file, src_version, landed_at FROM transfers WHERE operation_id IS NOT NULL) GROUP BY 1),
g AS (SELECT operation_id, COUNT(*) AS records, COUNT(DISTINCT status) AS distinct_statuses, COUNT(DISTINCT src_version) AS versions,
             MIN(transaction_dt) AS first_transaction_dt, MAX(transaction_dt) AS last_transaction_dt
      FROM transfers WHERE operation_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)
SELECT g.operation_id, g.records, d.distinct_rows, g.records - d.distinct_rows AS exact_copies, g.distinct_statuses, g.versions,
       g.first_transaction_dt, g.last_transaction_dt, r.status AS final_status
FROM g JOIN d USING (operation_id) JOIN r ON r.operation_id = g.operation_id AND r.rn = 1
