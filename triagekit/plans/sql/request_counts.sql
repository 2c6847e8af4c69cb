-- Recorded requests (no scrapes, each id once) per method, endpoint and status.
WITH recorded AS (
  SELECT * FROM api_requests WHERE endpoint <> '/metrics' QUALIFY row_number() OVER (PARTITION BY request_id) = 1
)
SELECT method, endpoint, status_code, count(*) AS n FROM recorded GROUP BY ALL
