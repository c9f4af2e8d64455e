-- Rows signed before board approval per country, their share and the earliest signing.
SELECT country, count(*) AS rows,
       count(*) FILTER (WHERE days_to_sign_the_loan < 0) AS signed_before_approval,
       -min(CASE WHEN days_to_sign_the_loan < 0 THEN days_to_sign_the_loan END) AS max_days_early,
       round(CAST(count(*) FILTER (WHERE days_to_sign_the_loan < 0) AS DOUBLE) / count(*), 4) AS share
FROM clean_statements
GROUP BY country
