-- Loans first appearing in each statement period.
WITH firsts AS (
    SELECT loan_number, min(end_of_period) AS end_of_period
    FROM clean_statements
    WHERE loan_number IS NOT NULL AND end_of_period <> DATE '1850-01-01'
    GROUP BY loan_number
)
SELECT end_of_period, count(*) AS new_loans FROM firsts GROUP BY end_of_period
