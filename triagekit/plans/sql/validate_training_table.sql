-- Training-mode checks of the checkpoint: columns, rows, null text and level, unknown level, missing class.
WITH s AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE medical_abstract IS NULL) AS null_text,
         count(*) FILTER (WHERE triage_level IS NULL) AS null_level,
         count(*) FILTER (WHERE triage_level IS NOT NULL AND triage_level NOT IN ('normal', 'atenção', 'urgente')) AS unknown_level,
         (count(*) FILTER (WHERE triage_level = 'normal') = 0)::INT + (count(*) FILTER (WHERE triage_level = 'atenção') = 0)::INT
           + (count(*) FILTER (WHERE triage_level = 'urgente') = 0)::INT AS missing_class
  FROM pseudolabel_checkpoint
),
checks AS (
  SELECT 'columns' AS check_name, CAST(0 AS BIGINT) AS violations FROM s
  UNION ALL SELECT 'rows', CAST(CASE WHEN n = 0 THEN 1 ELSE 0 END AS BIGINT) FROM s
  UNION ALL SELECT 'null_text', CAST(null_text AS BIGINT) FROM s
  UNION ALL SELECT 'null_level', CAST(null_level AS BIGINT) FROM s
  UNION ALL SELECT 'unknown_level', CAST(unknown_level AS BIGINT) FROM s
  UNION ALL SELECT 'missing_class', CAST(missing_class AS BIGINT) FROM s
)
SELECT check_name, 'train' AS mode, violations, violations = 0 AS passed FROM checks
