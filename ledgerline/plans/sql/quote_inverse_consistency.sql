-- Per day and unordered pair, the closing rate times the inverse pair's closing rate.
WITH q AS (
    SELECT currency_code, currency_code_with, CAST(date_update AS DATE) AS quote_date, currency_code_div AS rate,
           row_number() OVER (PARTITION BY currency_code, currency_code_with, CAST(date_update AS DATE)
                              ORDER BY date_update DESC, currency_code_div DESC NULLS LAST) AS rn
    FROM fx_quotes
    WHERE currency_code IS NOT NULL AND currency_code_with IS NOT NULL AND date_update IS NOT NULL
),
c AS (SELECT * FROM q WHERE rn = 1)
SELECT coalesce(f.quote_date, i.quote_date) AS quote_date,
       coalesce(f.currency_code, i.currency_code_with) AS currency_code,
       coalesce(f.currency_code_with, i.currency_code) AS currency_code_with,
       f.rate, i.rate AS inverse_rate, f.rate * i.rate AS product, abs(f.rate * i.rate - 1.0) AS deviation
FROM (SELECT * FROM c WHERE currency_code < currency_code_with) f
FULL JOIN (SELECT * FROM c WHERE currency_code > currency_code_with) i
  ON f.currency_code = i.currency_code_with AND f.currency_code_with = i.currency_code AND f.quote_date = i.quote_date
