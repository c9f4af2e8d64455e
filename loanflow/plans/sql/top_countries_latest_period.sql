-- The three countries with the largest principal in the latest statement period.
SELECT country, CAST(sum(CAST(orig_prin_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_amount
FROM clean_statements
WHERE end_of_period = (SELECT max(end_of_period) FROM clean_statements WHERE end_of_period <> DATE '1850-01-01')
GROUP BY country
ORDER BY total_amount DESC, country
LIMIT 3
