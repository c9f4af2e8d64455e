-- The cleaned statements, as the warehouse table reads them back.
SELECT * FROM clean_statements
