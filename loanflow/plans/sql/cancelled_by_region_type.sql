-- Cancelled amount per region and loan type.
SELECT region, loan_type, CAST(sum(CAST(cancelled_amount AS DECIMAL(18,2))) AS DOUBLE) AS cancelled_amount
FROM clean_statements
GROUP BY region, loan_type
