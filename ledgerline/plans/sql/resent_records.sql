-- Records delivered in two or more file versions.
SELECT operation_id, account_number_from, account_number_to, currency_code, country, status, transaction_type, amount, transaction_dt, COUNT(*) AS copies, COUNT(DISTINCT src_version) AS versions,
       MIN(landed_at) AS first_landed_at, MAX(landed_at) AS last_landed_at
FROM transfers GROUP BY ALL HAVING COUNT(DISTINCT src_version) >= 2
