-- What is due at the latest period, repaid in equal parts on every repayment day after it; year NULL without such days.
-- fsum, as thousands of daily parts added plainly lose the last digits.
WITH latest AS (SELECT max(end_of_period) AS p FROM clean_statements),
due AS (
    SELECT country, due_to_ibrd AS amount,
        CASE WHEN first_repayment_date IS NOT NULL AND last_repayment_date > p
             AND last_repayment_date >= first_repayment_date
             THEN generate_series(greatest(first_repayment_date, p + 1), last_repayment_date, INTERVAL 1 DAY) END AS days
    FROM clean_statements, latest
    WHERE end_of_period = p AND due_to_ibrd <> 0
),
parts AS (
    SELECT country, amount, unnest([NULL]) AS day FROM due WHERE days IS NULL
    UNION ALL
    SELECT country, amount / len(days), unnest(days) FROM due WHERE days IS NOT NULL
)
SELECT country, CAST(year(CAST(day AS DATE)) AS INTEGER) AS year, fsum(amount) AS expected_repayment
FROM parts GROUP BY ALL
