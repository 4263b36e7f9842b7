-- Completed transactions dropped by the account rule, per day and reason.
WITH t AS (SELECT CAST(transaction_dt AS DATE) AS d,
  CASE WHEN account_number_from IS NULL THEN 'null'
       WHEN regexp_full_match(account_number_from, '\s*[0-9]{1,20}\s*') AND NOT regexp_matches(account_number_from, '[1-9]') THEN 'zero'
       WHEN regexp_full_match(account_number_from, '\s*[0-9]{1,20}\s*') THEN 'valid'
       WHEN regexp_full_match(account_number_from, '\s*-[0-9]{1,20}\s*') AND regexp_matches(account_number_from, '[1-9]') THEN 'negative'
       ELSE 'not_numeric' END AS f,
  CASE WHEN account_number_to IS NULL THEN 'null'
       WHEN regexp_full_match(account_number_to, '\s*[0-9]{1,20}\s*') AND NOT regexp_matches(account_number_to, '[1-9]') THEN 'zero'
       WHEN regexp_full_match(account_number_to, '\s*[0-9]{1,20}\s*') THEN 'valid'
       WHEN regexp_full_match(account_number_to, '\s*-[0-9]{1,20}\s*') AND regexp_matches(account_number_to, '[1-9]') THEN 'negative'
       ELSE 'not_numeric' END AS t
  FROM transfers WHERE transaction_dt IS NOT NULL AND status = 'done')
SELECT d AS date_update, CASE WHEN f <> 'valid' THEN 'from_' || f ELSE 'to_' || t END AS reason, COUNT(*) AS rows
FROM t WHERE f <> 'valid' OR t <> 'valid' GROUP BY 1, 2
