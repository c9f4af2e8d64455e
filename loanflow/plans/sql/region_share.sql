-- Principal per region and its rounded percentage of the truncated portfolio total.
WITH total AS (
    SELECT CAST(trunc(sum(CAST(orig_prin_amount AS DECIMAL(18,2)))) AS BIGINT) AS t FROM clean_statements
),
by_region AS (
    SELECT region, CAST(sum(CAST(orig_prin_amount AS DECIMAL(18,2))) AS DOUBLE) AS principal_amount
    FROM clean_statements GROUP BY region
)
SELECT region, principal_amount,
       CASE WHEN t = 0 THEN NULL ELSE round(principal_amount * 100 / CAST(t AS DOUBLE), 0) END AS percentage_of_loan
FROM by_region, total
ORDER BY percentage_of_loan DESC NULLS LAST, region
