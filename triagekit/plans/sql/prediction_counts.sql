-- Successful predictions per served level, each request id once.
SELECT triage_level, count(DISTINCT request_id) AS n FROM api_requests WHERE triage_level IS NOT NULL GROUP BY triage_level
