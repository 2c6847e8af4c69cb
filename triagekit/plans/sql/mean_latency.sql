-- Request-weighted mean handling time in milliseconds.
WITH recorded AS (
  SELECT * FROM api_requests WHERE endpoint <> '/metrics' QUALIFY row_number() OVER (PARTITION BY request_id) = 1
)
SELECT sum(duration_s) / nullif(count(*), 0) * 1000 AS mean_ms FROM recorded
