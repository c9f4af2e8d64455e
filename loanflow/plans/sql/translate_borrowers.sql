-- Every distinct non-empty raw borrower with its translation from the known dictionary, else itself.
WITH dictionary AS (
    SELECT borrower AS k, min(translated) AS v FROM borrower_translations
    WHERE borrower IS NOT NULL AND translated IS NOT NULL GROUP BY borrower
),
names AS (SELECT DISTINCT borrower FROM loan_history WHERE borrower IS NOT NULL AND borrower <> '')
SELECT n.borrower, coalesce(d.v, n.borrower) AS translated
FROM names n LEFT JOIN dictionary d ON n.borrower = d.k
