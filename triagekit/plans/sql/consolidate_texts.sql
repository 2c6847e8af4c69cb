-- One row per distinct stripped text with a valid label: sorted ids, names in id order, origins, rows.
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
)
SELECT * FROM consolidated
