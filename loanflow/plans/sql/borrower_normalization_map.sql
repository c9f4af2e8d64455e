-- Each distinct raw borrower spelling and the name cleaning gives it.
WITH names AS (SELECT DISTINCT borrower FROM loan_history),
dictionary AS (
    SELECT borrower AS k, min(translated) AS v FROM borrower_translations
    WHERE borrower IS NOT NULL AND translated IS NOT NULL GROUP BY borrower
),
labelled AS (SELECT borrower, CASE WHEN borrower = '' THEN 'Others' ELSE borrower END AS b FROM names),
translated AS (SELECT l.borrower, coalesce(d.v, l.b) AS b FROM labelled l LEFT JOIN dictionary d ON l.b = d.k)
SELECT borrower,
       CASE WHEN b IS NULL THEN NULL
            WHEN regexp_replace(upper(b), '[^A-Z ,&.]', '', 'g') = '' THEN 'OTHER'
            ELSE regexp_replace(upper(b), '[^A-Z ,&.]', '', 'g') END AS normalized
FROM translated
