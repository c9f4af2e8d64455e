-- NULL count per column of the raw statements.
UNPIVOT (
    SELECT
        count(*) - count(end_of_period) AS end_of_period,
        count(*) - count(loan_number) AS loan_number,
        count(*) - count(region) AS region,
        count(*) - count(country_code) AS country_code,
        count(*) - count(country) AS country,
        count(*) - count(borrower) AS borrower,
        count(*) - count(gaurantor_countrycode) AS gaurantor_countrycode,
        count(*) - count(gaurantor_country) AS gaurantor_country,
        count(*) - count(loan_type) AS loan_type,
        count(*) - count(loan_status) AS loan_status,
        count(*) - count(interest_rate) AS interest_rate,
        count(*) - count(curr_of_commitment) AS curr_of_commitment,
        count(*) - count(project_id) AS project_id,
        count(*) - count(project_name) AS project_name,
        count(*) - count(orig_prin_amount) AS orig_prin_amount,
        count(*) - count(cancelled_amount) AS cancelled_amount,
        count(*) - count(undisbursed_amount) AS undisbursed_amount,
        count(*) - count(disbursed_amount) AS disbursed_amount,
        count(*) - count(repaid_to_ibrd) AS repaid_to_ibrd,
        count(*) - count(due_to_ibrd) AS due_to_ibrd,
        count(*) - count(exchange_adjustment) AS exchange_adjustment,
        count(*) - count(borrowers_obligation) AS borrowers_obligation,
        count(*) - count(sold_3rd_party) AS sold_3rd_party,
        count(*) - count(repaid_3rd_party) AS repaid_3rd_party,
        count(*) - count(due_3rd_party) AS due_3rd_party,
        count(*) - count(loans_held) AS loans_held,
        count(*) - count(first_repayment_date) AS first_repayment_date,
        count(*) - count(last_repayment_date) AS last_repayment_date,
        count(*) - count(agreement_signing_date) AS agreement_signing_date,
        count(*) - count(board_approval_date) AS board_approval_date,
        count(*) - count(effective_date) AS effective_date,
        count(*) - count(closed_date) AS closed_date,
        count(*) - count(last_disbursed_date) AS last_disbursed_date
    FROM loan_history
) ON COLUMNS(*) INTO NAME column_name VALUE null_count
