-- Rows per loan type, most frequent first.
SELECT loan_type, count(*) AS occurrences
FROM clean_statements
GROUP BY loan_type
ORDER BY occurrences DESC, loan_type
