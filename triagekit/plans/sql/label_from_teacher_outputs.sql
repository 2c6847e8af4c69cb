-- Corpus texts with a usable score of one teacher: the latest (then the most urgent) score of each, with provenance.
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
n AS (
  SELECT *, list_transform(items, lambda x: {'cls': CASE WHEN lower(regexp_replace(x.label, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) IN ('label_1', '1', 'urgent') THEN 'urgent'
                 WHEN lower(regexp_replace(x.label, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) IN ('label_0', '0', 'non-urgent', 'non_urgent', 'nonurgent') THEN 'non-urgent'
                 ELSE lower(regexp_replace(x.label, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) END, 'score': x.score}) AS norm FROM teacher_outputs
),
p AS (
  SELECT *, list_filter(norm, lambda x: x.cls = 'urgent')[-1] AS u, list_filter(norm, lambda x: x.cls = 'non-urgent')[-1] AS nu FROM n
),
ok AS (
  SELECT medical_abstract, teacher_model, scored_at, u.score AS urgent_score, nu.score AS nonurgent_score FROM p
  WHERE items IS NOT NULL AND len(items) > 0 AND u IS NOT NULL AND nu IS NOT NULL
    AND u.score IS NOT NULL AND nu.score IS NOT NULL AND NOT isnan(u.score) AND NOT isnan(nu.score)
),
latest AS (
  SELECT regexp_replace(medical_abstract, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t, urgent_score, nonurgent_score
  FROM ok WHERE teacher_model = 'triage-teacher-v2'
  QUALIFY row_number() OVER (PARTITION BY t ORDER BY scored_at DESC, urgent_score DESC, nonurgent_score DESC) = 1
),
tokens AS (SELECT medical_abstract, len(regexp_extract_all(medical_abstract, '[\p{L}\p{N}_]+')) + 2 AS n_tokens FROM consolidated)
SELECT c.medical_abstract,
       CASE WHEN urgent_score >= 0.70 THEN 'urgente' WHEN nonurgent_score >= 0.70 THEN 'normal' ELSE 'atenção' END AS triage_level,
       urgent_score, nonurgent_score, greatest(urgent_score, nonurgent_score) AS confidence,
       CASE WHEN urgent_score >= nonurgent_score THEN 'urgent' ELSE 'non-urgent' END AS binary_prediction,
       CAST(n_tokens AS BIGINT) AS n_tokens, n_tokens > 512 AS was_truncated,
       original_condition_labels, original_condition_names, original_splits,
       'triage-teacher-v2' AS pseudolabel_model, CAST(0.70 AS DOUBLE) AS pseudolabel_threshold, CAST(512 AS BIGINT) AS max_length
FROM consolidated c JOIN latest l ON c.medical_abstract = l.t JOIN tokens USING (medical_abstract)
