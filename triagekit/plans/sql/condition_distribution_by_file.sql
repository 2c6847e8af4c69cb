-- Count and share of each known condition per file, zeros included.
WITH rows AS (
  SELECT 'train' AS origin, condition_label FROM abstracts_train
  UNION ALL SELECT 'test' AS origin, condition_label FROM abstracts_test
),
known AS (SELECT r.origin, n.condition_name FROM rows r JOIN condition_names n ON r.condition_label = n.condition_label),
grid AS (SELECT o.origin, n.condition_name FROM (VALUES ('train'), ('test')) o(origin), condition_names n),
counts AS (SELECT origin, condition_name, count(*) AS n FROM known GROUP BY origin, condition_name),
totals AS (SELECT origin, count(*) AS total FROM known GROUP BY origin)
SELECT g.origin, g.condition_name, coalesce(c.n, 0) AS n,
       coalesce(CAST(coalesce(c.n, 0) AS DOUBLE) / nullif(t.total, 0), 0.0) AS share
FROM grid g LEFT JOIN counts c ON g.origin = c.origin AND g.condition_name = c.condition_name
LEFT JOIN totals t ON g.origin = t.origin
