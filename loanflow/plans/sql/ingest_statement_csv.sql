-- Typed raw rows of the well-formed records of the delivered statement lines.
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
good AS (
    SELECT * FROM records
    WHERE regexp_full_match(t, '(?:"(?:[^"]|"")*"|[^,"]*)(?:,(?:"(?:[^"]|"")*"|[^,"]*))*')
      AND len(fields) = coalesce(len(header), 33) AND len(fields) = 33
)
SELECT
    CASE WHEN regexp_full_match(split_part(fields[list_position(header, 'end_of_period')], ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(split_part(fields[list_position(header, 'end_of_period')], ' ', 1), '%m/%d/%Y') AS DATE) END AS end_of_period,
    fields[list_position(header, 'loan_number')] AS loan_number,
    fields[list_position(header, 'region')] AS region,
    fields[list_position(header, 'country_code')] AS country_code,
    fields[list_position(header, 'country')] AS country,
    fields[list_position(header, 'borrower')] AS borrower,
    fields[list_position(header, 'gaurantor_countrycode')] AS gaurantor_countrycode,
    fields[list_position(header, 'gaurantor_country')] AS gaurantor_country,
    fields[list_position(header, 'loan_type')] AS loan_type,
    fields[list_position(header, 'loan_status')] AS loan_status,
    CASE WHEN regexp_full_match(fields[list_position(header, 'interest_rate')], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(fields[list_position(header, 'interest_rate')] AS FLOAT) END AS interest_rate,
    fields[list_position(header, 'curr_of_commitment')] AS curr_of_commitment,
    fields[list_position(header, 'project_id')] AS project_id,
    fields[list_position(header, 'project_name')] AS project_name,
    CASE WHEN regexp_full_match(fields[list_position(header, 'orig_prin_amount')], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(fields[list_position(header, 'orig_prin_amount')] AS DOUBLE) END AS orig_prin_amount,
    CASE WHEN regexp_full_match(fields[list_position(header, 'cancelled_amount')], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(fields[list_position(header, 'cancelled_amount')] AS DOUBLE) END AS cancelled_amount,
    CASE WHEN regexp_full_match(fields[list_position(header, 'undisbursed_amount')], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(fields[list_position(header, 'undisbursed_amount')] AS DOUBLE) END AS undisbursed_amount,
    CASE WHEN regexp_full_match(fields[list_position(header, 'disbursed_amount')], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(fields[list_position(header, 'disbursed_amount')] AS DOUBLE) END AS disbursed_amount,
    CASE WHEN regexp_full_match(fields[list_position(header, 'repaid_to_ibrd')], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(fields[list_position(header, 'repaid_to_ibrd')] AS DOUBLE) END AS repaid_to_ibrd,
    CASE WHEN regexp_full_match(fields[list_position(header, 'due_to_ibrd')], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(fields[list_position(header, 'due_to_ibrd')] AS DOUBLE) END AS due_to_ibrd,
    CASE WHEN regexp_full_match(fields[list_position(header, 'exchange_adjustment')], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(fields[list_position(header, 'exchange_adjustment')] AS DOUBLE) END AS exchange_adjustment,
    CASE WHEN regexp_full_match(fields[list_position(header, 'borrowers_obligation')], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(fields[list_position(header, 'borrowers_obligation')] AS DOUBLE) END AS borrowers_obligation,
    CASE WHEN regexp_full_match(fields[list_position(header, 'sold_3rd_party')], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(fields[list_position(header, 'sold_3rd_party')] AS DOUBLE) END AS sold_3rd_party,
    CASE WHEN regexp_full_match(fields[list_position(header, 'repaid_3rd_party')], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(fields[list_position(header, 'repaid_3rd_party')] AS DOUBLE) END AS repaid_3rd_party,
    CASE WHEN regexp_full_match(fields[list_position(header, 'due_3rd_party')], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(fields[list_position(header, 'due_3rd_party')] AS DOUBLE) END AS due_3rd_party,
    CASE WHEN regexp_full_match(fields[list_position(header, 'loans_held')], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(fields[list_position(header, 'loans_held')] AS DOUBLE) END AS loans_held,
    CASE WHEN regexp_full_match(split_part(fields[list_position(header, 'first_repayment_date')], ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(split_part(fields[list_position(header, 'first_repayment_date')], ' ', 1), '%m/%d/%Y') AS DATE) END AS first_repayment_date,
    CASE WHEN regexp_full_match(split_part(fields[list_position(header, 'last_repayment_date')], ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(split_part(fields[list_position(header, 'last_repayment_date')], ' ', 1), '%m/%d/%Y') AS DATE) END AS last_repayment_date,
    CASE WHEN regexp_full_match(split_part(fields[list_position(header, 'agreement_signing_date')], ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(split_part(fields[list_position(header, 'agreement_signing_date')], ' ', 1), '%m/%d/%Y') AS DATE) END AS agreement_signing_date,
    CASE WHEN regexp_full_match(split_part(fields[list_position(header, 'board_approval_date')], ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(split_part(fields[list_position(header, 'board_approval_date')], ' ', 1), '%m/%d/%Y') AS DATE) END AS board_approval_date,
    CASE WHEN regexp_full_match(split_part(fields[list_position(header, 'effective_date')], ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(split_part(fields[list_position(header, 'effective_date')], ' ', 1), '%m/%d/%Y') AS DATE) END AS effective_date,
    CASE WHEN regexp_full_match(split_part(fields[list_position(header, 'closed_date')], ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(split_part(fields[list_position(header, 'closed_date')], ' ', 1), '%m/%d/%Y') AS DATE) END AS closed_date,
    CASE WHEN regexp_full_match(split_part(fields[list_position(header, 'last_disbursed_date')], ' ', 1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(split_part(fields[list_position(header, 'last_disbursed_date')], ' ', 1), '%m/%d/%Y') AS DATE) END AS last_disbursed_date
FROM good
