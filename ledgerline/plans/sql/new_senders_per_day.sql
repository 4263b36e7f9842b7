-- Senders first seen each day and the running number of senders.
WITH v AS (SELECT CAST(transaction_dt AS DATE) AS d, account_number_from AS s FROM transfers WHERE transaction_dt IS NOT NULL AND status = 'done'
      AND regexp_full_match(account_number_from, '\s*[0-9]{1,20}\s*') AND regexp_matches(account_number_from, '[1-9]')
      AND regexp_full_match(account_number_to, '\s*[0-9]{1,20}\s*') AND regexp_matches(account_number_to, '[1-9]')),
f AS (SELECT s, MIN(d) AS d FROM v GROUP BY 1),
days AS (SELECT DISTINCT d FROM v),
n AS (SELECT days.d, COUNT(f.s) AS new_senders FROM days LEFT JOIN f ON f.d = days.d GROUP BY 1)
SELECT d AS date_update, CAST(new_senders AS BIGINT) AS new_senders,
       CAST(SUM(new_senders) OVER (ORDER BY d) AS BIGINT) AS cumulative_senders FROM n
