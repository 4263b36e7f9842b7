-- Last quote of each day per currency pair.
WITH q AS (SELECT *, CAST(date_update AS DATE) AS quote_date,
                  row_number() OVER (PARTITION BY currency_code, currency_code_with, CAST(date_update AS DATE)
                                     ORDER BY date_update DESC, currency_code_div DESC NULLS LAST) AS rn,
                  COUNT(*) OVER (PARTITION BY currency_code, currency_code_with, CAST(date_update AS DATE)) AS quotes
           FROM fx_quotes WHERE currency_code IS NOT NULL AND currency_code_with IS NOT NULL AND date_update IS NOT NULL)
SELECT currency_code, currency_code_with, quote_date, currency_code_div AS closing_rate, date_update AS closing_time, quotes
FROM q WHERE rn = 1
