-- Cleaned history plus the cleaned snapshot rows whose loan and period history lacks.
SELECT * FROM clean_statements
UNION ALL
SELECT * FROM clean_latest l
WHERE NOT EXISTS (
    SELECT 1 FROM clean_statements h
    WHERE h.loan_number = l.loan_number AND h.end_of_period = l.end_of_period
)
