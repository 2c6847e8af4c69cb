-- On disagreeing pairs: native top-two margin (mean, max) and the largest probability gap.
WITH a AS (
  SELECT model_version, split, row_no, predicted_level AS pa, probabilities AS prob_a, latency_ms
  FROM backend_predictions WHERE backend = 'native' AND predicted_level IS NOT NULL
),
b AS (
  SELECT model_version, split, row_no, predicted_level AS pb, probabilities AS prob_b
  FROM backend_predictions WHERE backend = 'portable' AND predicted_level IS NOT NULL
),
pairs AS (
  SELECT a.*, b.pb, b.prob_b,
    list_sort(map_values(a.prob_a), 'DESC')[1] - list_sort(map_values(a.prob_a), 'DESC')[2] AS margin,
    greatest(abs(a.prob_a['normal'] - b.prob_b['normal']), abs(a.prob_a['atenção'] - b.prob_b['atenção']),
             abs(a.prob_a['urgente'] - b.prob_b['urgente'])) AS gap
  FROM a JOIN b USING (model_version, split, row_no)
)
SELECT model_version, split, count(*) AS n_divergent, round(avg(margin), 4) AS margin_mean,
       round(max(margin), 4) AS margin_max, round(max(gap), 4) AS max_gap
FROM pairs WHERE pa <> pb GROUP BY model_version, split
