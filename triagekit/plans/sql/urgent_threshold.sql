-- Per model and backend: the most precise threshold for 'urgente' on validation that catches 70% of the urgent rows, checked on test.
WITH scored AS (
  SELECT model_version, backend, split, coalesce(true_level = 'urgente', false) AS urgent, probabilities['urgente'] AS p
  FROM backend_predictions WHERE probabilities['urgente'] IS NOT NULL AND NOT isnan(probabilities['urgente'])
),
models AS (SELECT DISTINCT model_version, backend FROM scored),
candidates AS (SELECT DISTINCT model_version, backend, p AS t FROM scored WHERE split = 'validation'),
rated AS (
  SELECT c.model_version, c.backend, c.t, s.split,
         coalesce(count(*) FILTER (WHERE s.urgent AND s.p >= c.t) / nullif(CAST(count(*) FILTER (WHERE s.p >= c.t) AS DOUBLE), 0), 0) AS precision_at,
         coalesce(count(*) FILTER (WHERE s.urgent AND s.p >= c.t) / nullif(CAST(count(*) FILTER (WHERE s.urgent) AS DOUBLE), 0), 0) AS recall_at
  FROM candidates c JOIN scored s ON s.model_version IS NOT DISTINCT FROM c.model_version AND s.backend IS NOT DISTINCT FROM c.backend
  GROUP BY c.model_version, c.backend, c.t, s.split
),
chosen AS (
  SELECT * FROM rated WHERE split = 'validation' AND recall_at >= 0.70
  QUALIFY row_number() OVER (PARTITION BY model_version, backend ORDER BY precision_at DESC, recall_at DESC, t DESC) = 1
)
SELECT m.model_version, m.backend, c.t AS threshold, c.precision_at AS validation_precision, c.recall_at AS validation_recall,
       CASE WHEN c.t IS NOT NULL THEN coalesce(r.precision_at, 0) END AS test_precision,
       CASE WHEN c.t IS NOT NULL THEN coalesce(r.recall_at, 0) END AS test_recall
FROM models m
LEFT JOIN chosen c ON c.model_version IS NOT DISTINCT FROM m.model_version AND c.backend IS NOT DISTINCT FROM m.backend
LEFT JOIN rated r ON r.split = 'test' AND r.t = c.t AND r.model_version IS NOT DISTINCT FROM c.model_version AND r.backend IS NOT DISTINCT FROM c.backend
