-- Stand-in teacher items for every distinct stripped text.
WITH rows AS (
  SELECT medical_abstract FROM abstracts_train UNION ALL SELECT medical_abstract FROM abstracts_test
),
texts AS (
  SELECT DISTINCT regexp_replace(medical_abstract, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t FROM rows WHERE medical_abstract IS NOT NULL
),
counted AS (SELECT t, CAST(len(regexp_extract_all(t, '[\p{L}\p{N}_]+')) AS DOUBLE) AS n FROM texts)
SELECT t AS medical_abstract,
       [{'label': 'LABEL_1', 'score': n / (n + 200.0)}, {'label': 'LABEL_0', 'score': 200.0 / (n + 200.0)}] AS items
FROM counted
