-- The 32-column cleaned form of loan_history, as a standalone query.
WITH usable AS (
    SELECT country_code, country
    FROM country_lookup
    WHERE country_code IS NOT NULL AND country_code <> ''
      AND country IS NOT NULL AND country <> ''
      AND country NOT IN ('Repaid', 'Disbursed')
),
name_by_code AS (SELECT country_code AS k, min(country) AS v FROM usable GROUP BY country_code),
code_by_name AS (SELECT country AS k, min(country_code) AS v FROM usable GROUP BY country),
dictionary AS (
    SELECT borrower AS k, min(translated) AS v
    FROM borrower_translations
    WHERE borrower IS NOT NULL AND translated IS NOT NULL
    GROUP BY borrower
),
kept AS (
    SELECT h.*, n.v AS found_name, c.v AS found_code
    FROM loan_history h
    LEFT JOIN name_by_code n ON h.gaurantor_countrycode = n.k
    LEFT JOIN code_by_name c ON h.gaurantor_country = c.k
    WHERE h.loan_status IS NOT NULL AND h.loan_type IS NOT NULL
      AND h.country IS NOT NULL AND h.country NOT IN ('Repaid', 'Disbursed')
),
repaired AS (
    SELECT *,
        CASE WHEN (gaurantor_country IS NULL OR gaurantor_country = '') AND found_name IS NOT NULL
             THEN found_name ELSE gaurantor_country END AS g_name,
        CASE WHEN (gaurantor_countrycode IS NULL OR gaurantor_countrycode = '') AND found_code IS NOT NULL
             THEN found_code ELSE gaurantor_countrycode END AS g_code,
        CASE WHEN borrower = '' THEN 'Others' ELSE borrower END AS b_labelled
    FROM kept
),
translated AS (
    SELECT r.*, coalesce(d.v, r.b_labelled) AS b_translated
    FROM repaired r LEFT JOIN dictionary d ON r.b_labelled = d.k
)
SELECT
    loan_number,
    country_code,
    CASE WHEN country = '' THEN 'Others' ELSE country END AS country,
    loan_type,
    loan_status,
    CAST(CASE WHEN interest_rate IS NULL OR isnan(interest_rate) THEN 0 ELSE interest_rate END AS FLOAT) AS interest_rate,
    CASE WHEN project_id = '' THEN 'Others' ELSE project_id END AS project_id,
    CASE WHEN project_name = '' THEN 'Others' ELSE project_name END AS project_name,
    CASE WHEN orig_prin_amount IS NULL OR isnan(orig_prin_amount) THEN 0 ELSE orig_prin_amount END AS orig_prin_amount,
    CASE WHEN cancelled_amount IS NULL OR isnan(cancelled_amount) THEN 0 ELSE cancelled_amount END AS cancelled_amount,
    CASE WHEN undisbursed_amount IS NULL OR isnan(undisbursed_amount) THEN 0 ELSE undisbursed_amount END AS undisbursed_amount,
    CASE WHEN disbursed_amount IS NULL OR isnan(disbursed_amount) THEN 0 ELSE disbursed_amount END AS disbursed_amount,
    CASE WHEN repaid_to_ibrd IS NULL OR isnan(repaid_to_ibrd) THEN 0 ELSE repaid_to_ibrd END AS repaid_to_ibrd,
    CASE WHEN due_to_ibrd IS NULL OR isnan(due_to_ibrd) THEN 0 ELSE due_to_ibrd END AS due_to_ibrd,
    CASE WHEN exchange_adjustment IS NULL OR isnan(exchange_adjustment) THEN 0 ELSE exchange_adjustment END AS exchange_adjustment,
    CASE WHEN borrowers_obligation IS NULL OR isnan(borrowers_obligation) THEN 0 ELSE borrowers_obligation END AS borrowers_obligation,
    CASE WHEN sold_3rd_party IS NULL OR isnan(sold_3rd_party) THEN 0 ELSE sold_3rd_party END AS sold_3rd_party,
    CASE WHEN repaid_3rd_party IS NULL OR isnan(repaid_3rd_party) THEN 0 ELSE repaid_3rd_party END AS repaid_3rd_party,
    CASE WHEN due_3rd_party IS NULL OR isnan(due_3rd_party) THEN 0 ELSE due_3rd_party END AS due_3rd_party,
    CASE WHEN loans_held IS NULL OR isnan(loans_held) THEN 0 ELSE loans_held END AS loans_held,
    first_repayment_date,
    last_repayment_date,
    coalesce(effective_date, DATE '1850-01-01') AS effective_date,
    coalesce(closed_date, DATE '1850-01-01') AS closed_date,
    coalesce(last_disbursed_date, DATE '1850-01-01') AS last_disbursed_date,
    coalesce(end_of_period, DATE '1850-01-01') AS end_of_period,
    coalesce(CAST(agreement_signing_date - board_approval_date AS DOUBLE), CAST('Infinity' AS DOUBLE)) AS days_to_sign_the_loan,
    coalesce(CAST(last_repayment_date - first_repayment_date AS DOUBLE), CAST('Infinity' AS DOUBLE)) AS time_taken_for_repayment,
    CASE WHEN g_name = '' THEN 'Others' ELSE g_name END AS gaurantor_country,
    CASE WHEN g_code = '' THEN 'Others' ELSE g_code END AS gaurantor_countrycode,
    CASE
        WHEN b_translated IS NULL THEN NULL
        WHEN regexp_replace(upper(b_translated), '[^A-Z ,&.]', '', 'g') = '' THEN 'OTHER'
        ELSE regexp_replace(upper(b_translated), '[^A-Z ,&.]', '', 'g')
    END AS borrower,
    upper(CASE WHEN region = '' THEN 'Others' ELSE region END) AS region
FROM translated
