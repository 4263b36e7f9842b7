-- Every landed transaction row with the first staging rule it breaks.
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
