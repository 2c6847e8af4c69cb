-- Latency per model and backend: count, mean, linear median and p95, min, max (3 places), speed-up over native.
WITH s AS (
  SELECT model_version, backend, count(*) AS n, avg(latency_ms) AS mean_ms, quantile_cont(latency_ms, 0.5) AS median_ms,
         quantile_cont(latency_ms, 0.95) AS p95_ms, min(latency_ms) AS min_ms, max(latency_ms) AS max_ms
  FROM backend_predictions WHERE latency_ms IS NOT NULL GROUP BY model_version, backend
)
SELECT s.model_version, s.backend, s.n, round(s.mean_ms, 3) AS mean_ms, round(s.median_ms, 3) AS median_ms,
       round(s.p95_ms, 3) AS p95_ms, round(s.min_ms, 3) AS min_ms, round(s.max_ms, 3) AS max_ms,
       nat.mean_ms / s.mean_ms AS speedup
FROM s LEFT JOIN (SELECT model_version, mean_ms FROM s WHERE backend = 'native') nat USING (model_version)
