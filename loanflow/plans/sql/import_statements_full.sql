-- Every source row, as the tab-delimited copy reads it back.
SELECT * FROM loan_history
