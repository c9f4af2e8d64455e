-- Source rows newer than the latest period already imported.
SELECT * FROM loan_latest
WHERE end_of_period > (SELECT max(end_of_period) FROM loan_history)
