-- Hourly running totals per endpoint (no icon) and per error status over the full hour grid.
WITH recorded AS (
  SELECT * FROM api_requests WHERE endpoint <> '/metrics' QUALIFY row_number() OVER (PARTITION BY request_id) = 1
),
events AS (
  SELECT 'endpoint' AS series, endpoint AS label, date_trunc('hour', ts AT TIME ZONE 'UTC') AS h FROM recorded WHERE endpoint <> '/favicon.ico'
  UNION ALL
  SELECT 'status_code', CAST(status_code AS VARCHAR), date_trunc('hour', ts AT TIME ZONE 'UTC') FROM recorded WHERE NOT (status_code BETWEEN 200 AND 299)
),
span AS (SELECT min(h) AS lo, max(h) AS hi FROM events),
hours AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS h FROM span),
labels AS (SELECT DISTINCT series, label FROM events),
hourly AS (SELECT series, label, h, count(*) AS n FROM events GROUP BY ALL)
SELECT l.series, l.label, hours.h AS hour_start,
       CAST(sum(coalesce(hourly.n, 0)) OVER (PARTITION BY l.series, l.label ORDER BY hours.h) AS BIGINT) AS total
FROM labels l CROSS JOIN hours LEFT JOIN hourly ON hourly.series = l.series AND hourly.label = l.label AND hourly.h = hours.h
