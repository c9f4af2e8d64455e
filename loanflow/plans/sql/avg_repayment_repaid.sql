-- Mean repayment days of fully repaid loans per raw country value.
SELECT country,
       round(avg(CASE WHEN loan_status = 'Fully Repaid'
                      THEN CAST(last_repayment_date - first_repayment_date AS DOUBLE) END)) AS average_repayment_days
FROM loan_history
GROUP BY country
ORDER BY country NULLS FIRST
