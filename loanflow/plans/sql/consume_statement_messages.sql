-- Decoded statement rows, one per distinct record of the statement topic.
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
),
rows AS (
    SELECT "partition", "offset", "timestamp", from_json(body, '["VARCHAR"]') AS fields
    FROM checked WHERE reason IS NULL
),
decoded AS (
SELECT "partition", "offset", "timestamp",
    nullif(fields[1], '') AS loan_number,
    nullif(fields[2], '') AS country_code,
    nullif(fields[3], '') AS country,
    nullif(fields[4], '') AS loan_type,
    nullif(fields[5], '') AS loan_status,
    TRY_CAST(nullif(fields[6], '') AS FLOAT) AS interest_rate,
    nullif(fields[7], '') AS project_id,
    nullif(fields[8], '') AS project_name,
    TRY_CAST(nullif(fields[9], '') AS DOUBLE) AS orig_prin_amount,
    TRY_CAST(nullif(fields[10], '') AS DOUBLE) AS cancelled_amount,
    TRY_CAST(nullif(fields[11], '') AS DOUBLE) AS undisbursed_amount,
    TRY_CAST(nullif(fields[12], '') AS DOUBLE) AS disbursed_amount,
    TRY_CAST(nullif(fields[13], '') AS DOUBLE) AS repaid_to_ibrd,
    TRY_CAST(nullif(fields[14], '') AS DOUBLE) AS due_to_ibrd,
    TRY_CAST(nullif(fields[15], '') AS DOUBLE) AS exchange_adjustment,
    TRY_CAST(nullif(fields[16], '') AS DOUBLE) AS borrowers_obligation,
    TRY_CAST(nullif(fields[17], '') AS DOUBLE) AS sold_3rd_party,
    TRY_CAST(nullif(fields[18], '') AS DOUBLE) AS repaid_3rd_party,
    TRY_CAST(nullif(fields[19], '') AS DOUBLE) AS due_3rd_party,
    TRY_CAST(nullif(fields[20], '') AS DOUBLE) AS loans_held,
    TRY_CAST(nullif(fields[21], '') AS DATE) AS first_repayment_date,
    TRY_CAST(nullif(fields[22], '') AS DATE) AS last_repayment_date,
    TRY_CAST(nullif(fields[23], '') AS DATE) AS effective_date,
    TRY_CAST(nullif(fields[24], '') AS DATE) AS closed_date,
    TRY_CAST(nullif(fields[25], '') AS DATE) AS last_disbursed_date,
    TRY_CAST(nullif(fields[26], '') AS DATE) AS end_of_period,
    TRY_CAST(nullif(fields[27], '') AS DOUBLE) AS days_to_sign_the_loan,
    TRY_CAST(nullif(fields[28], '') AS DOUBLE) AS time_taken_for_repayment,
    nullif(fields[29], '') AS gaurantor_country,
    nullif(fields[30], '') AS gaurantor_countrycode,
    nullif(fields[31], '') AS borrower,
    nullif(fields[32], '') AS region
FROM rows
)
SELECT * FROM decoded
