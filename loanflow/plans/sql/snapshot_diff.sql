-- Loans whose distinct rows for 2020-12-31 differ between history and the snapshot.
WITH h AS (
    SELECT DISTINCT * FROM clean_statements
    WHERE end_of_period = DATE '2020-12-31' AND loan_number IS NOT NULL
),
l AS (
    SELECT DISTINCT * FROM clean_latest
    WHERE end_of_period = DATE '2020-12-31' AND loan_number IS NOT NULL
),
differing AS (
    SELECT loan_number FROM (SELECT * FROM h EXCEPT SELECT * FROM l)
    UNION
    SELECT loan_number FROM (SELECT * FROM l EXCEPT SELECT * FROM h)
)
SELECT d.loan_number,
       CASE WHEN d.loan_number NOT IN (SELECT loan_number FROM h) THEN 'added'
            WHEN d.loan_number NOT IN (SELECT loan_number FROM l) THEN 'removed'
            ELSE 'changed' END AS change
FROM differing d
