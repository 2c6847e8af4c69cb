-- Cumulative counts per standard bound, duration sum and count per method and endpoint.
WITH recorded AS (
  SELECT * FROM api_requests WHERE endpoint <> '/metrics' QUALIFY row_number() OVER (PARTITION BY request_id) = 1
),
bounds AS (SELECT * FROM (VALUES (0.005), (0.01), (0.025), (0.05), (0.075), (0.1), (0.25), (0.5), (0.75), (1.0), (2.5), (5.0), (7.5), (10.0), ('inf'::DOUBLE)) v(le)),
pairs AS (SELECT method, endpoint, sum(duration_s) AS duration_sum, count(*) AS request_count FROM recorded GROUP BY method, endpoint)
SELECT p.method, p.endpoint, CAST(b.le AS DOUBLE) AS le,
       (SELECT count(*) FROM recorded r WHERE r.method = p.method AND r.endpoint = p.endpoint AND r.duration_s <= b.le) AS cumulative_count,
       p.duration_sum, p.request_count
FROM pairs p, bounds b
