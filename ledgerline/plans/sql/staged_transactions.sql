-- Landed transaction rows that pass the staging rules.
SELECT operation_id, account_number_from, account_number_to, currency_code, country, status, transaction_type, amount, transaction_dt FROM transfers
WHERE operation_id IS NOT NULL AND transaction_dt IS NOT NULL
      AND coalesce(length(operation_id) <= 100, true) AND coalesce(length(account_number_from) <= 20, true)
      AND coalesce(length(account_number_to) <= 20, true) AND coalesce(length(currency_code) <= 3, true)
      AND coalesce(length(country) <= 40, true) AND coalesce(length(status) <= 12, true)
      AND coalesce(length(transaction_type) <= 20, true)
