-- Raw statements with days to sign and, for fully repaid loans, days to repay.
SELECT *,
       CAST(agreement_signing_date - board_approval_date AS INTEGER) AS days_to_sign_the_loan,
       CASE WHEN loan_status = 'Fully Repaid'
            THEN CAST(last_repayment_date - first_repayment_date AS INTEGER) END AS time_taken_for_repayment
FROM loan_history
