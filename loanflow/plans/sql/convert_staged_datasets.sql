-- Row counts of the converted staged datasets.
SELECT 'df_csv' AS dataset, 'csv' AS source_format, (SELECT count(*) FROM clean_latest) AS rows
UNION ALL
SELECT 'df_orc_zlib', 'orc', (SELECT count(*) FROM clean_statements)
UNION ALL
SELECT 'df_parquet_snappy', 'parquet', (SELECT count(*) FROM clean_statements)
