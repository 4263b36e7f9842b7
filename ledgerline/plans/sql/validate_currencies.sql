-- Every landed quote with the first staging rule it breaks.
SELECT *,
       CASE WHEN date_update IS NULL THEN 'null_date_update'
            WHEN length(currency_code) > 3 THEN 'too_long:currency_code'
            WHEN length(currency_code_with) > 3 THEN 'too_long:currency_code_with'
       END AS reject_reason
FROM fx_quotes
