-- Raw rows that cleaning drops, with the reason.
SELECT loan_number, end_of_period,
       CASE WHEN loan_status IS NULL OR loan_type IS NULL THEN 'missing_status_or_type' ELSE 'bad_country' END AS reason
FROM loan_history
WHERE loan_status IS NULL OR loan_type IS NULL OR country IS NULL OR country IN ('Repaid', 'Disbursed')
