-- Loans changing status between consecutive periods of their own.
WITH per_period AS (
    SELECT loan_number, end_of_period, min(loan_status) AS to_status
    FROM clean_statements
    WHERE loan_number IS NOT NULL AND end_of_period <> DATE '1850-01-01'
    GROUP BY loan_number, end_of_period
),
moves AS (
    SELECT end_of_period, to_status,
           lag(to_status) OVER (PARTITION BY loan_number ORDER BY end_of_period) AS from_status
    FROM per_period
)
SELECT end_of_period, from_status, to_status, count(*) AS loans
FROM moves
WHERE from_status IS NOT NULL AND from_status <> to_status
GROUP BY end_of_period, from_status, to_status
