-- Rows without a repayment date per country and their share of the country's rows.
SELECT country, count(*) AS rows,
       count(*) FILTER (WHERE time_taken_for_repayment = CAST('Infinity' AS DOUBLE)) AS missing_repayment_dates,
       round(CAST(count(*) FILTER (WHERE time_taken_for_repayment = CAST('Infinity' AS DOUBLE)) AS DOUBLE) / count(*), 4) AS missing_share
FROM clean_statements
GROUP BY country
