-- Successful prediction latency per model version in ms; p95 is the element at floor(0.95 (n-1)).
WITH d AS (
  SELECT model_version, duration_s * 1000 AS d FROM api_requests
  WHERE method = 'POST' AND endpoint = '/predict' AND status_code = 200 AND model_version IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY request_id) = 1
)
SELECT model_version, count(*) AS n, avg(d) AS mean_ms,
       list_sort(list(d))[CAST(floor(0.95 * (count(*) - 1)) AS BIGINT) + 1] AS p95_ms, min(d) AS min_ms, max(d) AS max_ms
FROM d GROUP BY model_version
