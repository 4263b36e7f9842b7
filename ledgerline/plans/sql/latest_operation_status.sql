-- One current record per operation id.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY operation_id ORDER BY transaction_dt DESC NULLS LAST, landed_at DESC NULLS LAST, src_version DESC NULLS LAST, account_number_from DESC NULLS LAST, account_number_to DESC NULLS LAST, currency_code DESC NULLS LAST, country DESC NULLS LAST, status DESC NULLS LAST, transaction_type DESC NULLS LAST, amount DESC NULLS LAST, src_file DESC NULLS LAST) AS rn,
                  COUNT(*) OVER (PARTITION BY operation_id) AS records
           FROM transfers WHERE operation_id IS NOT NULL)
SELECT operation_id, account_number_from, account_number_to, currency_code, country, status, transaction_type, amount, transaction_dt, src_file, src_version, landed_at, records FROM r WHERE rn = 1
