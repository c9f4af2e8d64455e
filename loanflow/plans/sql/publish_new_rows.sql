-- Messages for the cleaned snapshot rows of periods history lacks.
SELECT 'loans' AS topic, CAST(NULL AS BLOB) AS key,
    encode(to_json([
        coalesce(loan_number, ''),
        coalesce(country_code, ''),
        coalesce(country, ''),
        coalesce(loan_type, ''),
        coalesce(loan_status, ''),
        CASE WHEN interest_rate IS NULL THEN '' WHEN isnan(interest_rate) THEN 'NaN' WHEN interest_rate = CAST('Infinity' AS DOUBLE) THEN 'Infinity' WHEN interest_rate = CAST('-Infinity' AS DOUBLE) THEN '-Infinity' WHEN interest_rate = 0 THEN '0.0' ELSE CAST(interest_rate AS VARCHAR) END,
        coalesce(project_id, ''),
        coalesce(project_name, ''),
        CASE WHEN orig_prin_amount IS NULL THEN '' WHEN isnan(orig_prin_amount) THEN 'NaN' WHEN orig_prin_amount = CAST('Infinity' AS DOUBLE) THEN 'Infinity' WHEN orig_prin_amount = CAST('-Infinity' AS DOUBLE) THEN '-Infinity' WHEN orig_prin_amount = 0 THEN '0.0' ELSE CAST(orig_prin_amount AS VARCHAR) END,
        CASE WHEN cancelled_amount IS NULL THEN '' WHEN isnan(cancelled_amount) THEN 'NaN' WHEN cancelled_amount = CAST('Infinity' AS DOUBLE) THEN 'Infinity' WHEN cancelled_amount = CAST('-Infinity' AS DOUBLE) THEN '-Infinity' WHEN cancelled_amount = 0 THEN '0.0' ELSE CAST(cancelled_amount AS VARCHAR) END,
        CASE WHEN undisbursed_amount IS NULL THEN '' WHEN isnan(undisbursed_amount) THEN 'NaN' WHEN undisbursed_amount = CAST('Infinity' AS DOUBLE) THEN 'Infinity' WHEN undisbursed_amount = CAST('-Infinity' AS DOUBLE) THEN '-Infinity' WHEN undisbursed_amount = 0 THEN '0.0' ELSE CAST(undisbursed_amount AS VARCHAR) END,
        CASE WHEN disbursed_amount IS NULL THEN '' WHEN isnan(disbursed_amount) THEN 'NaN' WHEN disbursed_amount = CAST('Infinity' AS DOUBLE) THEN 'Infinity' WHEN disbursed_amount = CAST('-Infinity' AS DOUBLE) THEN '-Infinity' WHEN disbursed_amount = 0 THEN '0.0' ELSE CAST(disbursed_amount AS VARCHAR) END,
        CASE WHEN repaid_to_ibrd IS NULL THEN '' WHEN isnan(repaid_to_ibrd) THEN 'NaN' WHEN repaid_to_ibrd = CAST('Infinity' AS DOUBLE) THEN 'Infinity' WHEN repaid_to_ibrd = CAST('-Infinity' AS DOUBLE) THEN '-Infinity' WHEN repaid_to_ibrd = 0 THEN '0.0' ELSE CAST(repaid_to_ibrd AS VARCHAR) END,
        CASE WHEN due_to_ibrd IS NULL THEN '' WHEN isnan(due_to_ibrd) THEN 'NaN' WHEN due_to_ibrd = CAST('Infinity' AS DOUBLE) THEN 'Infinity' WHEN due_to_ibrd = CAST('-Infinity' AS DOUBLE) THEN '-Infinity' WHEN due_to_ibrd = 0 THEN '0.0' ELSE CAST(due_to_ibrd AS VARCHAR) END,
        CASE WHEN exchange_adjustment IS NULL THEN '' WHEN isnan(exchange_adjustment) THEN 'NaN' WHEN exchange_adjustment = CAST('Infinity' AS DOUBLE) THEN 'Infinity' WHEN exchange_adjustment = CAST('-Infinity' AS DOUBLE) THEN '-Infinity' WHEN exchange_adjustment = 0 THEN '0.0' ELSE CAST(exchange_adjustment AS VARCHAR) END,
        CASE WHEN borrowers_obligation IS NULL THEN '' WHEN isnan(borrowers_obligation) THEN 'NaN' WHEN borrowers_obligation = CAST('Infinity' AS DOUBLE) THEN 'Infinity' WHEN borrowers_obligation = CAST('-Infinity' AS DOUBLE) THEN '-Infinity' WHEN borrowers_obligation = 0 THEN '0.0' ELSE CAST(borrowers_obligation AS VARCHAR) END,
        CASE WHEN sold_3rd_party IS NULL THEN '' WHEN isnan(sold_3rd_party) THEN 'NaN' WHEN sold_3rd_party = CAST('Infinity' AS DOUBLE) THEN 'Infinity' WHEN sold_3rd_party = CAST('-Infinity' AS DOUBLE) THEN '-Infinity' WHEN sold_3rd_party = 0 THEN '0.0' ELSE CAST(sold_3rd_party AS VARCHAR) END,
        CASE WHEN repaid_3rd_party IS NULL THEN '' WHEN isnan(repaid_3rd_party) THEN 'NaN' WHEN repaid_3rd_party = CAST('Infinity' AS DOUBLE) THEN 'Infinity' WHEN repaid_3rd_party = CAST('-Infinity' AS DOUBLE) THEN '-Infinity' WHEN repaid_3rd_party = 0 THEN '0.0' ELSE CAST(repaid_3rd_party AS VARCHAR) END,
        CASE WHEN due_3rd_party IS NULL THEN '' WHEN isnan(due_3rd_party) THEN 'NaN' WHEN due_3rd_party = CAST('Infinity' AS DOUBLE) THEN 'Infinity' WHEN due_3rd_party = CAST('-Infinity' AS DOUBLE) THEN '-Infinity' WHEN due_3rd_party = 0 THEN '0.0' ELSE CAST(due_3rd_party AS VARCHAR) END,
        CASE WHEN loans_held IS NULL THEN '' WHEN isnan(loans_held) THEN 'NaN' WHEN loans_held = CAST('Infinity' AS DOUBLE) THEN 'Infinity' WHEN loans_held = CAST('-Infinity' AS DOUBLE) THEN '-Infinity' WHEN loans_held = 0 THEN '0.0' ELSE CAST(loans_held AS VARCHAR) END,
        coalesce(CAST(first_repayment_date AS VARCHAR), ''),
        coalesce(CAST(last_repayment_date AS VARCHAR), ''),
        coalesce(CAST(effective_date AS VARCHAR), ''),
        coalesce(CAST(closed_date AS VARCHAR), ''),
        coalesce(CAST(last_disbursed_date AS VARCHAR), ''),
        coalesce(CAST(end_of_period AS VARCHAR), ''),
        CASE WHEN days_to_sign_the_loan IS NULL THEN '' WHEN isnan(days_to_sign_the_loan) THEN 'NaN' WHEN days_to_sign_the_loan = CAST('Infinity' AS DOUBLE) THEN 'Infinity' WHEN days_to_sign_the_loan = CAST('-Infinity' AS DOUBLE) THEN '-Infinity' WHEN days_to_sign_the_loan = 0 THEN '0.0' ELSE CAST(days_to_sign_the_loan AS VARCHAR) END,
        CASE WHEN time_taken_for_repayment IS NULL THEN '' WHEN isnan(time_taken_for_repayment) THEN 'NaN' WHEN time_taken_for_repayment = CAST('Infinity' AS DOUBLE) THEN 'Infinity' WHEN time_taken_for_repayment = CAST('-Infinity' AS DOUBLE) THEN '-Infinity' WHEN time_taken_for_repayment = 0 THEN '0.0' ELSE CAST(time_taken_for_repayment AS VARCHAR) END,
        coalesce(gaurantor_country, ''),
        coalesce(gaurantor_countrycode, ''),
        coalesce(borrower, ''),
        coalesce(region, '')
    ])) AS value
FROM clean_latest
WHERE end_of_period NOT IN (SELECT end_of_period FROM clean_statements)
