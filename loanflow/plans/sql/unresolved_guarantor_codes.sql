-- Non-blank guarantor codes that the country lookup cannot resolve.
SELECT gaurantor_countrycode, count(*) AS rows
FROM loan_history
WHERE gaurantor_countrycode IS NOT NULL AND gaurantor_countrycode <> ''
  AND gaurantor_countrycode NOT IN (
      SELECT country_code FROM country_lookup
      WHERE country_code IS NOT NULL AND country_code <> '' AND country IS NOT NULL AND country <> ''
        AND country NOT IN ('Repaid', 'Disbursed'))
GROUP BY gaurantor_countrycode
