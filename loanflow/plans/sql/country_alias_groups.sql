-- Country codes grouped through shared names: smallest linked code and group size.
WITH RECURSIVE pairs AS (
    SELECT country_code, country FROM country_lookup
    UNION
    SELECT country_code, country FROM loan_history
),
edges AS (
    SELECT DISTINCT country_code, country FROM pairs
    WHERE country_code IS NOT NULL AND country_code <> '' AND country IS NOT NULL AND country <> ''
      AND country NOT IN ('Repaid', 'Disbursed')
),
links AS (
    SELECT DISTINCT a.country_code AS src, b.country_code AS dst
    FROM edges a JOIN edges b ON a.country = b.country
),
reach(src, dst) AS (
    SELECT src, dst FROM links
    UNION
    SELECT r.src, l.dst FROM reach r JOIN links l ON r.dst = l.src
)
SELECT src AS country_code, min(dst) AS group_code, count(DISTINCT dst) AS group_size
FROM reach
GROUP BY src
