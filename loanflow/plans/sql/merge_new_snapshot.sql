-- Cleaned history plus the cleaned snapshot rows of periods history lacks.
SELECT * FROM clean_statements
UNION ALL
SELECT * FROM clean_latest
WHERE end_of_period NOT IN (SELECT end_of_period FROM clean_statements)
