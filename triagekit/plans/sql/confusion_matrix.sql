-- Counts of true against predicted level per model, backend and split; all nine cells.
WITH groups AS (
  SELECT DISTINCT model_version, backend, split FROM backend_predictions WHERE predicted_level IS NOT NULL
),
levels AS (SELECT * FROM (VALUES ('normal'), ('atenção'), ('urgente')) v(lvl)),
counts AS (
  SELECT model_version, backend, split, true_level, predicted_level, count(*) AS n
  FROM backend_predictions WHERE predicted_level IS NOT NULL
  GROUP BY ALL
)
SELECT g.model_version, g.backend, g.split, t.lvl AS true_level, p.lvl AS predicted_level, coalesce(c.n, 0) AS n
FROM groups g CROSS JOIN levels t CROSS JOIN levels p
LEFT JOIN counts c ON c.model_version = g.model_version AND c.backend = g.backend AND c.split = g.split
  AND c.true_level = t.lvl AND c.predicted_level = p.lvl
