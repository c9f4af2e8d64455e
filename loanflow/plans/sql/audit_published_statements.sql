-- Distinct statements per period by whether the tables and the topic hold them.
WITH stated AS (
    SELECT DISTINCT loan_number, end_of_period FROM (SELECT * FROM clean_statements UNION ALL SELECT * FROM clean_latest)
    WHERE loan_number <> '' AND end_of_period IS NOT NULL
),
sent AS (
    SELECT DISTINCT loan_number, end_of_period FROM consumed_messages
    WHERE loan_number <> '' AND end_of_period IS NOT NULL
)
SELECT coalesce(s.end_of_period, m.end_of_period) AS end_of_period,
    count(s.loan_number) AS stated,
    count(*) FILTER (s.loan_number IS NOT NULL AND m.loan_number IS NOT NULL) AS published,
    count(*) FILTER (m.loan_number IS NULL) AS missing,
    count(*) FILTER (s.loan_number IS NULL) AS unexpected
FROM stated s FULL JOIN sent m ON s.loan_number = m.loan_number AND s.end_of_period = m.end_of_period
GROUP BY 1
