-- The merged history, as its CSV export reads it back.
SELECT * FROM clean_statements
UNION ALL
SELECT * FROM clean_latest
WHERE end_of_period NOT IN (SELECT end_of_period FROM clean_statements)
