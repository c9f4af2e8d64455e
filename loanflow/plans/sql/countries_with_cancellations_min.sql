-- Countries with a cancelled row and at least 100 rows.
SELECT country, count(*) AS total_requests
FROM clean_statements
GROUP BY country
HAVING bool_or(loan_status IN ('Fully Cancelled', 'Cancelled')) AND count(*) >= 100
ORDER BY total_requests DESC, country
