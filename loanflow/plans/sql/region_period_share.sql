-- Each region's share of principal within each statement period.
WITH by_region AS (
    SELECT end_of_period, region, sum(CAST(orig_prin_amount AS DECIMAL(18,2))) AS p
    FROM clean_statements GROUP BY end_of_period, region
),
totals AS (SELECT end_of_period, CAST(sum(p) AS DOUBLE) AS t FROM by_region GROUP BY end_of_period)
SELECT b.end_of_period, b.region, CAST(b.p AS DOUBLE) AS principal_amount,
       CASE WHEN t.t = 0 THEN NULL ELSE round(CAST(b.p AS DOUBLE) * 100 / t.t, 2) END AS percentage_of_loan
FROM by_region b JOIN totals t ON b.end_of_period = t.end_of_period
