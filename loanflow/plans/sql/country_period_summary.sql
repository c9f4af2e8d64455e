-- Rows, distinct loans and summed amounts per country and period.
SELECT country, end_of_period,
       count(*) AS rows,
       count(DISTINCT loan_number) AS loans,
       CAST(sum(CAST(orig_prin_amount AS DECIMAL(18,2))) AS DOUBLE) AS principal,
       CAST(sum(CAST(disbursed_amount AS DECIMAL(18,2))) AS DOUBLE) AS disbursed,
       CAST(sum(CAST(repaid_to_ibrd AS DECIMAL(18,2))) AS DOUBLE) AS repaid,
       CAST(sum(CAST(cancelled_amount AS DECIMAL(18,2))) AS DOUBLE) AS cancelled
FROM clean_statements
GROUP BY country, end_of_period
