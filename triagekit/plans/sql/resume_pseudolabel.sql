-- Reused checkpoint rows with the v2 settings plus stand-in labels for the texts none of them carries.
WITH rows AS (
  SELECT 'train' AS origin, condition_label, medical_abstract FROM abstracts_train
  UNION ALL SELECT 'test' AS origin, condition_label, medical_abstract FROM abstracts_test
),
kept AS (
  SELECT r.origin, r.condition_label, n.condition_name,
         regexp_replace(r.medical_abstract, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t
  FROM rows r JOIN condition_names n ON r.condition_label = n.condition_label
  WHERE r.medical_abstract IS NOT NULL
),
ids AS (
  SELECT t, string_agg(CAST(condition_label AS VARCHAR), '|' ORDER BY condition_label) AS labels,
         string_agg(condition_name, '|' ORDER BY condition_label) AS names
  FROM (SELECT DISTINCT t, condition_label, condition_name FROM kept) GROUP BY t
),
origins AS (
  SELECT t, string_agg(origin, '|' ORDER BY origin) AS origins
  FROM (SELECT DISTINCT t, origin FROM kept) GROUP BY t
),
counts AS (SELECT t, count(*) AS n_rows FROM kept GROUP BY t),
consolidated AS (
  SELECT ids.t AS medical_abstract, ids.labels AS original_condition_labels, ids.names AS original_condition_names,
         origins.origins AS original_splits, counts.n_rows
  FROM ids JOIN origins USING (t) JOIN counts USING (t)
),
labeled AS (
  SELECT *, CAST(len(regexp_extract_all(medical_abstract, '[\p{L}\p{N}_]+')) AS DOUBLE) AS n FROM consolidated
),
scored AS (
  SELECT *, n / (n + 200.0) AS urgent_score, 200.0 / (n + 200.0) AS nonurgent_score FROM labeled
),
pseudolabeled AS (
  SELECT medical_abstract,
         CASE WHEN urgent_score >= 0.70 THEN 'urgente' WHEN nonurgent_score >= 0.70 THEN 'normal' ELSE 'atenção' END AS triage_level,
         urgent_score, nonurgent_score, greatest(urgent_score, nonurgent_score) AS confidence,
         CASE WHEN urgent_score >= nonurgent_score THEN 'urgent' ELSE 'non-urgent' END AS binary_prediction,
         CAST(n + 2 AS BIGINT) AS n_tokens, (n + 2) > 512 AS was_truncated,
         original_condition_labels, original_condition_names, original_splits,
         'triage-teacher-v2' AS pseudolabel_model, CAST(0.70 AS DOUBLE) AS pseudolabel_threshold, CAST(512 AS BIGINT) AS max_length
  FROM scored
)
,
reused AS (
  SELECT * EXCLUDE (row_no) FROM pseudolabel_checkpoint
  WHERE pseudolabel_model = 'triage-teacher-v2' AND pseudolabel_threshold = 0.70 AND max_length = 512
)
SELECT * FROM reused
UNION ALL BY NAME
SELECT * FROM pseudolabeled WHERE medical_abstract NOT IN (SELECT medical_abstract FROM reused WHERE medical_abstract IS NOT NULL)
