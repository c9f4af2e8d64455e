-- Per loan type, the region with the highest cancelled amount.
WITH sums AS (
    SELECT region, loan_type, CAST(sum(CAST(cancelled_amount AS DECIMAL(18,2))) AS DOUBLE) AS cancelled_amount
    FROM clean_statements GROUP BY region, loan_type
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY loan_type ORDER BY cancelled_amount DESC, region ASC NULLS LAST) AS r
    FROM sums
)
SELECT loan_type, region, cancelled_amount FROM ranked WHERE r = 1
