-- Records and distinct operations per event day and raw status.
SELECT CAST(transaction_dt AS DATE) AS date_update, status, COUNT(*) AS records, COUNT(DISTINCT operation_id) AS operations
FROM transfers WHERE transaction_dt IS NOT NULL GROUP BY 1, 2
