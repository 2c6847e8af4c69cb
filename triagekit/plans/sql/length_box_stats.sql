-- Quartiles (linear), IQR, whiskers within 1.5 IQR and outliers of words per training abstract per condition.
WITH v AS (
  SELECT n.condition_name,
         CAST(len(regexp_extract_all(coalesce(t.medical_abstract, ''), '[\p{L}\p{N}_]+')) AS DOUBLE) AS w
  FROM abstracts_train t JOIN condition_names n ON t.condition_label = n.condition_label
),
q AS (
  SELECT condition_name, count(*) AS n, quantile_cont(w, 0.25) AS q1, quantile_cont(w, 0.5) AS median,
         quantile_cont(w, 0.75) AS q3
  FROM v GROUP BY condition_name
)
SELECT q.condition_name, q.n, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
       min(v.w) FILTER (WHERE v.w >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
       max(v.w) FILTER (WHERE v.w <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
       count(*) FILTER (WHERE v.w < q.q1 - 1.5 * (q.q3 - q.q1) OR v.w > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers
FROM q JOIN v ON q.condition_name = v.condition_name
GROUP BY q.condition_name, q.n, q.q1, q.median, q.q3
