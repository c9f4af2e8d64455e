-- Rows per project in the country Norvaland.
SELECT project_name, 'Norvaland' AS country, count(*) AS occurrences
FROM clean_statements
WHERE country = 'Norvaland'
GROUP BY project_name
ORDER BY occurrences DESC, project_name
