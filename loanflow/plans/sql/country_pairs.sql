-- Distinct country code and name pairs of the raw statements.
SELECT DISTINCT country_code, country FROM loan_history
