-- Transactions over 1000 times the median amount of their currency and type.
WITH trans AS (
    SELECT *, CAST(transaction_dt AS DATE) AS date_update, abs(amount) AS size FROM transfers
    WHERE transaction_dt IS NOT NULL AND status = 'done' AND amount IS NOT NULL AND currency_code IS NOT NULL
      AND regexp_full_match(account_number_from, '\s*[0-9]{1,20}\s*') AND regexp_matches(account_number_from, '[1-9]')
      AND regexp_full_match(account_number_to, '\s*[0-9]{1,20}\s*') AND regexp_matches(account_number_to, '[1-9]')
),
usual AS (SELECT currency_code, transaction_type, median(size) AS usual_amount FROM trans WHERE size > 0 GROUP BY 1, 2),
days AS (SELECT currency_code, date_update, SUM(size) AS day_size FROM trans GROUP BY 1, 2)
SELECT t.date_update, operation_id, account_number_from, t.currency_code, t.transaction_type, amount, usual_amount,
       size / usual_amount AS times_usual, least(size / day_size, 1.0) AS day_share
FROM trans t
JOIN usual u ON u.currency_code = t.currency_code AND u.transaction_type IS NOT DISTINCT FROM t.transaction_type
JOIN days d ON d.currency_code = t.currency_code AND d.date_update = t.date_update
WHERE size > 1000 * usual_amount
