-- Landed quotes that pass the staging rules.
SELECT currency_code, currency_code_with, date_update, currency_code_div FROM fx_quotes
WHERE date_update IS NOT NULL AND coalesce(length(currency_code) <= 3, true)
      AND coalesce(length(currency_code_with) <= 3, true)
