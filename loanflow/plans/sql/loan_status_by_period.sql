-- Distinct loans, rows and principal per period and status.
SELECT end_of_period, loan_status,
       count(DISTINCT loan_number) AS loans,
       count(*) AS rows,
       CAST(sum(CAST(orig_prin_amount AS DECIMAL(18,2))) AS DOUBLE) AS principal
FROM clean_statements
GROUP BY end_of_period, loan_status
