-- Test-split comparison of the flagship model's backends: agreement, divergence, mean latency.
WITH a AS (
  SELECT model_version, split, row_no, predicted_level AS pa, probabilities AS prob_a, latency_ms
  FROM backend_predictions WHERE backend = 'native' AND predicted_level IS NOT NULL AND model_version = 'logreg-tfidf-2024.03' AND split = 'test'
),
b AS (
  SELECT model_version, split, row_no, predicted_level AS pb, probabilities AS prob_b
  FROM backend_predictions WHERE backend = 'portable' AND predicted_level IS NOT NULL AND model_version = 'logreg-tfidf-2024.03' AND split = 'test'
),
pairs AS (
  SELECT a.*, b.pb, b.prob_b,
    list_sort(map_values(a.prob_a), 'DESC')[1] - list_sort(map_values(a.prob_a), 'DESC')[2] AS margin,
    greatest(abs(a.prob_a['normal'] - b.prob_b['normal']), abs(a.prob_a['atenção'] - b.prob_b['atenção']),
             abs(a.prob_a['urgente'] - b.prob_b['urgente'])) AS gap
  FROM a JOIN b USING (model_version, split, row_no)
),
lat AS (
  SELECT avg(latency_ms) FILTER (WHERE backend = 'native') AS nat, avg(latency_ms) FILTER (WHERE backend = 'portable') AS por
  FROM backend_predictions WHERE model_version = 'logreg-tfidf-2024.03' AND split = 'test'
)
SELECT count(*) AS n_compared, count(*) FILTER (WHERE pa <> pb) AS n_disagree,
       round(1 - CAST(count(*) FILTER (WHERE pa <> pb) AS DOUBLE) / nullif(count(*), 0), 6) AS agreement,
       round(avg(margin) FILTER (WHERE pa <> pb), 4) AS margin_mean, round(max(margin) FILTER (WHERE pa <> pb), 4) AS margin_max,
       round(max(gap) FILTER (WHERE pa <> pb), 4) AS max_gap,
       round(any_value(lat.nat), 3) AS native_mean_ms, round(any_value(lat.por), 3) AS portable_mean_ms,
       any_value(lat.nat) / any_value(lat.por) AS speedup
FROM pairs, lat
