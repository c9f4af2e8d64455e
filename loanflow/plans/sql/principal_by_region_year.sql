-- Principal per region and statement year.
SELECT region, CAST(year(end_of_period) AS INTEGER) AS year,
       CAST(sum(CAST(orig_prin_amount AS DECIMAL(18,2))) AS DOUBLE) AS sum_principal_amount
FROM clean_statements
GROUP BY region, year(end_of_period)
