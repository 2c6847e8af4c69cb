-- Stand-in labels of the seeded 200-text sample: counts, shares, confidence and truncation per level.
WITH rows AS (
  SELECT medical_abstract FROM abstracts_train UNION ALL SELECT medical_abstract FROM abstracts_test
),
texts AS (
  SELECT DISTINCT regexp_replace(medical_abstract, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t FROM rows WHERE medical_abstract IS NOT NULL
),
sample AS (
  SELECT t FROM (SELECT t, row_number() OVER (ORDER BY md5('42:sample:' || t), t) AS r FROM texts) WHERE r <= 200
),
scored AS (
  SELECT CAST(len(regexp_extract_all(t, '[\p{L}\p{N}_]+')) AS DOUBLE) AS n FROM sample
),
labeled AS (
  SELECT CASE WHEN n / (n + 200.0) >= 0.70 THEN 'urgente' WHEN 200.0 / (n + 200.0) >= 0.70 THEN 'normal' ELSE 'atenção' END AS lvl,
         greatest(n / (n + 200.0), 200.0 / (n + 200.0)) AS confidence, n + 2 AS n_tokens
  FROM scored
),
levels AS (SELECT * FROM (VALUES ('normal'), ('atenção'), ('urgente')) v(triage_level))
SELECT levels.triage_level, count(labeled.lvl) AS n,
       coalesce(CAST(count(labeled.lvl) AS DOUBLE) / nullif((SELECT count(*) FROM labeled), 0), 0.0) AS share,
       avg(labeled.confidence) AS mean_confidence,
       count(*) FILTER (WHERE labeled.n_tokens > 512) AS n_truncated
FROM levels LEFT JOIN labeled ON labeled.lvl = levels.triage_level
GROUP BY levels.triage_level
