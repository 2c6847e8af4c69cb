-- Distinct stripped non-null texts of both raw files.
WITH rows AS (
  SELECT medical_abstract FROM abstracts_train
  UNION ALL SELECT medical_abstract FROM abstracts_test
)
SELECT DISTINCT regexp_replace(medical_abstract, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS medical_abstract
FROM rows WHERE medical_abstract IS NOT NULL
