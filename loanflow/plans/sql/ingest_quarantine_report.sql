-- Malformed records per delivered file and reason, with the file's record count.
WITH lines AS (
    SELECT file_name, line_number, line, regexp_replace(line, '\r$', '') AS t FROM statement_lines
),
headers AS (
    SELECT file_name, list_transform(regexp_extract_all(',' || t, ',("(?:[^"]|"")*"|[^,"]*)', 1),
            lambda f: CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END) AS header
    FROM lines WHERE line_number = 1
),
records AS (
    SELECT l.file_name, l.line_number, l.t, h.header,
        list_transform(regexp_extract_all(',' || l.t, ',("(?:[^"]|"")*"|[^,"]*)', 1),
            lambda f: CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
    FROM lines l LEFT JOIN headers h ON l.file_name = h.file_name
    WHERE l.line_number > 1 AND l.t <> ''
),
checked AS (
    SELECT file_name,
        CASE
            WHEN NOT regexp_full_match(t, '(?:"(?:[^"]|"")*"|[^,"]*)(?:,(?:"(?:[^"]|"")*"|[^,"]*))*') THEN 'bad_quoting'
            WHEN len(fields) <> coalesce(len(header), 33) OR len(fields) <> 33 THEN 'field_count'
        END AS reason
    FROM records
),
totals AS (SELECT file_name, count(*) AS records FROM records GROUP BY file_name)
SELECT c.file_name, c.reason, count(*) AS quarantined, t.records
FROM checked c JOIN totals t ON c.file_name = t.file_name
WHERE c.reason IS NOT NULL
GROUP BY c.file_name, c.reason, t.records
