-- Distinct raw borrower names.
SELECT DISTINCT borrower FROM loan_history
