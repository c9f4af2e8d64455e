-- Mean repayment days per country over finite durations only.
SELECT country,
       round(avg(CASE WHEN isfinite(time_taken_for_repayment) THEN time_taken_for_repayment END)) AS average_repayment_days
FROM clean_statements
GROUP BY country
ORDER BY average_repayment_days NULLS LAST, country
