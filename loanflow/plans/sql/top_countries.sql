-- The three countries with the largest summed principal, ties by name.
SELECT country, CAST(sum(CAST(orig_prin_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_amount
FROM clean_statements
GROUP BY country
ORDER BY total_amount DESC, country
LIMIT 3
