-- Mart keys stored more than once.
SELECT date_update, currency_from, COUNT(*) AS stored_rows,
       COUNT(DISTINCT (date_update, currency_from, amount_total, cnt_transactions, avg_transactions_per_account, cnt_accounts_make_transactions)) AS distinct_versions
FROM metrics_mart GROUP BY 1, 2 HAVING COUNT(*) >= 2
