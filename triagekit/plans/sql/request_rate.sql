-- Requests per endpoint in 300 s windows sliding by 60 s; a request counts if logged at most 600 s after the window end.
WITH r AS (
  SELECT * FROM api_requests WHERE endpoint NOT IN ('/metrics', '/favicon.ico')
  QUALIFY row_number() OVER (PARTITION BY request_id) = 1
),
w AS (
  SELECT endpoint, logged_at,
         to_timestamp(floor(epoch(ts) / 60) * 60 - k * 60) AS ws
  FROM r, (SELECT unnest(range(0, 5)) AS k) ks
),
timely AS (
  SELECT endpoint, ws, ws + INTERVAL 300 SECOND AS we FROM w
  WHERE ws + INTERVAL 300 SECOND + INTERVAL 600 SECOND >= logged_at
)
SELECT ws AS window_start, we AS window_end, endpoint, count(*) AS n, count(*) / 300.0 AS rate
FROM timely GROUP BY ALL
