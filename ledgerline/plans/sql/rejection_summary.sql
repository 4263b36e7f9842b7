-- Rejected rows per source, arrival day and reason.
WITH vt AS (
    SELECT *,
           CASE WHEN operation_id IS NULL THEN 'null_operation_id'
                WHEN transaction_dt IS NULL THEN 'null_transaction_dt'
                WHEN length(operation_id) > 100 THEN 'too_long:operation_id'
                WHEN length(account_number_from) > 20 THEN 'too_long:account_number_from'
                WHEN length(account_number_to) > 20 THEN 'too_long:account_number_to'
                WHEN length(currency_code) > 3 THEN 'too_long:currency_code'
                WHEN length(country) > 40 THEN 'too_long:country'
                WHEN length(status) > 12 THEN 'too_long:status'
                WHEN length(transaction_type) > 20 THEN 'too_long:transaction_type'
           END AS reject_reason
    FROM transfers
),
vc AS (
    SELECT *,
           CASE WHEN date_update IS NULL THEN 'null_date_update'
                WHEN length(currency_code) > 3 THEN 'too_long:currency_code'
                WHEN length(currency_code_with) > 3 THEN 'too_long:currency_code_with'
           END AS reject_reason
    FROM fx_quotes
)
SELECT 'transactions' AS source, CAST(landed_at AS DATE) AS arrival_date, reject_reason, COUNT(*) AS rejected, COUNT(DISTINCT src_version) AS files
FROM vt WHERE reject_reason IS NOT NULL GROUP BY 1, 2, 3
UNION ALL
SELECT 'currencies', CAST(landed_at AS DATE), reject_reason, COUNT(*), COUNT(DISTINCT src_version)
FROM vc WHERE reject_reason IS NOT NULL GROUP BY 1, 2, 3
