-- Principal per country and period, and its change from the country's previous period.
WITH by_period AS (
    SELECT country, end_of_period, sum(CAST(orig_prin_amount AS DECIMAL(18,2))) AS p
    FROM clean_statements
    WHERE end_of_period <> DATE '1850-01-01'
    GROUP BY country, end_of_period
)
SELECT country, end_of_period, CAST(p AS DOUBLE) AS principal,
       CAST(p - lag(p) OVER (PARTITION BY country ORDER BY end_of_period) AS DOUBLE) AS change
FROM by_period
