-- Snapshot rows that identify a statement, and history rows whose statement the snapshot lacks.
WITH restated AS (
    SELECT * FROM clean_latest WHERE loan_number IS NOT NULL AND end_of_period <> DATE '1850-01-01'
)
SELECT * FROM restated
UNION ALL
SELECT * FROM clean_statements h
WHERE NOT EXISTS (
    SELECT 1 FROM restated r WHERE r.loan_number = h.loan_number AND r.end_of_period = h.end_of_period
)
