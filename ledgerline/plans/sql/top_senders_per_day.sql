-- The ten senders with the most valid transactions per day.
WITH c AS (SELECT CAST(transaction_dt AS DATE) AS date_update, account_number_from, COUNT(*) AS transactions
           FROM transfers WHERE transaction_dt IS NOT NULL AND status = 'done'
      AND regexp_full_match(account_number_from, '\s*[0-9]{1,20}\s*') AND regexp_matches(account_number_from, '[1-9]')
      AND regexp_full_match(account_number_to, '\s*[0-9]{1,20}\s*') AND regexp_matches(account_number_to, '[1-9]')
           GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY date_update ORDER BY transactions DESC, account_number_from ASC) AS rank FROM c)
SELECT date_update, CAST(rank AS INTEGER) AS rank, account_number_from, transactions FROM r WHERE rank <= 10
