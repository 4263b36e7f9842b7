-- Per day, the busiest sender's share of valid transactions.
WITH c AS (
    SELECT CAST(transaction_dt AS DATE) AS date_update, account_number_from, COUNT(*) AS n
    FROM transfers
    WHERE transaction_dt IS NOT NULL AND status = 'done'
      AND regexp_full_match(account_number_from, '\s*[0-9]{1,20}\s*') AND regexp_matches(account_number_from, '[1-9]')
      AND regexp_full_match(account_number_to, '\s*[0-9]{1,20}\s*') AND regexp_matches(account_number_to, '[1-9]')
    GROUP BY 1, 2
)
SELECT date_update, CAST(SUM(n) AS BIGINT) AS transactions, COUNT(*) AS senders,
       MAX(n) AS top_sender_transactions, MAX(n) / SUM(n) AS top_sender_share
FROM c GROUP BY 1
