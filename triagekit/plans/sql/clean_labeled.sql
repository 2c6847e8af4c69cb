-- Stripped, non-empty texts with a valid level; per text the row with the smallest row_no.
WITH s AS (
  SELECT * REPLACE (regexp_replace(medical_abstract, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS medical_abstract) FROM pseudolabel_checkpoint
),
valid AS (
  SELECT * FROM s
  WHERE medical_abstract IS NOT NULL AND medical_abstract <> '' AND triage_level IN ('normal', 'atenção', 'urgente')
)
SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY medical_abstract ORDER BY row_no) = 1
