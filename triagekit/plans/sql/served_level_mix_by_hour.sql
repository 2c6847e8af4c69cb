-- Hourly count and share of each served level, all three per hour with predictions.
WITH p AS (
  SELECT date_trunc('hour', ts AT TIME ZONE 'UTC') AS hour_start, triage_level
  FROM api_requests WHERE triage_level IS NOT NULL QUALIFY row_number() OVER (PARTITION BY request_id) = 1
),
hours AS (SELECT hour_start, count(*) AS total FROM p GROUP BY hour_start),
levels AS (SELECT * FROM (VALUES ('normal'), ('atenção'), ('urgente')) v(lvl))
SELECT h.hour_start, l.lvl AS triage_level, count(p.triage_level) AS n, CAST(count(p.triage_level) AS DOUBLE) / h.total AS share
FROM hours h CROSS JOIN levels l LEFT JOIN p ON p.hour_start = h.hour_start AND p.triage_level = l.lvl
GROUP BY h.hour_start, l.lvl, h.total
