-- Records and undecodable records per whole hour of publish time.
WITH records AS (
    SELECT * FROM loan_messages
    WHERE topic = 'loans'
    QUALIFY row_number() OVER (PARTITION BY "partition", "offset" ORDER BY "timestamp") = 1
),
texts AS (SELECT *, try(decode(value)) AS t FROM records),
inner_texts AS (
    SELECT *,
        CASE WHEN t IS NOT NULL AND json_valid(t) AND json_type(t) = 'VARCHAR' THEN t ->> '$' ELSE t END AS body
    FROM texts
),
checked AS (
    SELECT *,
        CASE
            WHEN value IS NULL THEN 'not_json'
            WHEN t IS NULL THEN 'not_utf8'
            WHEN NOT json_valid(t) THEN 'not_json'
            WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'ARRAY'
                 AND json_array_length(body) = 32
                 AND list_bool_and(list_transform(json_extract(body, '$[*]'), lambda x: json_type(x) = 'VARCHAR'))
                THEN NULL
            ELSE 'not_row'
        END AS reason
    FROM inner_texts
)
SELECT date_trunc('hour', "timestamp") AS window_start, count(*) AS records,
       count(*) FILTER (WHERE reason IS NOT NULL) AS undecodable
FROM checked
GROUP BY date_trunc('hour', "timestamp")
