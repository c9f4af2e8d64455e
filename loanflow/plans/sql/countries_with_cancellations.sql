-- Countries with a cancelled row, with the number of all their rows.
SELECT country, count(*) AS total_requests
FROM clean_statements
GROUP BY country
HAVING bool_or(loan_status IN ('Fully Cancelled', 'Cancelled'))
ORDER BY total_requests DESC, country
