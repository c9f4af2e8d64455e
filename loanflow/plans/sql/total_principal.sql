-- Summed principal truncated toward zero.
SELECT CAST(trunc(sum(CAST(orig_prin_amount AS DECIMAL(18,2)))) AS BIGINT) AS total_principal
FROM clean_statements
