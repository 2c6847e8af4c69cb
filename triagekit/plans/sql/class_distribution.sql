-- Count and share of each level among the cleaned rows, zeros included.
WITH s AS (SELECT * REPLACE (regexp_replace(medical_abstract, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS medical_abstract) FROM pseudolabel_checkpoint),
valid AS (
  SELECT * FROM s WHERE medical_abstract IS NOT NULL AND medical_abstract <> ''
    AND triage_level IN ('normal', 'atenção', 'urgente')
),
cleaned AS (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY medical_abstract ORDER BY row_no) = 1),
levels AS (SELECT * FROM (VALUES ('normal'), ('atenção'), ('urgente')) v(triage_level))
SELECT l.triage_level, count(c.triage_level) AS n,
       coalesce(CAST(count(c.triage_level) AS DOUBLE) / nullif((SELECT count(*) FROM cleaned), 0), 0.0) AS share
FROM levels l LEFT JOIN cleaned c ON c.triage_level = l.triage_level
GROUP BY l.triage_level
