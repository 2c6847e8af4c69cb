-- The first 200 distinct stripped texts by md5('42:sample:' || text), then text.
WITH rows AS (
  SELECT medical_abstract FROM abstracts_train UNION ALL SELECT medical_abstract FROM abstracts_test
),
texts AS (
  SELECT DISTINCT regexp_replace(medical_abstract, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t FROM rows WHERE medical_abstract IS NOT NULL
),
ranked AS (SELECT t, row_number() OVER (ORDER BY md5('42:sample:' || t), t) - 1 AS position FROM texts)
SELECT CAST(position AS BIGINT) AS position, t AS medical_abstract FROM ranked WHERE position < 200
