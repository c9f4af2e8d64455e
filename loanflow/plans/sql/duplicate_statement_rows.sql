-- Loan and period keys held by more than one row, with their distinct versions.
WITH versions AS (
    SELECT *, count(*) AS copies
    FROM loan_history
    GROUP BY ALL
)
SELECT loan_number, end_of_period, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS distinct_rows
FROM versions
GROUP BY loan_number, end_of_period
HAVING sum(copies) > 1
