-- Mean repayment days per country, infinite when a repayment date is missing.
SELECT country, round(avg(time_taken_for_repayment)) AS average_repayment_days
FROM clean_statements
GROUP BY country
ORDER BY average_repayment_days, country
