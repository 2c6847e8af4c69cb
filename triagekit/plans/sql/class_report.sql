-- Precision, recall, F1 and support per level, with macro and support-weighted averages.
WITH stats AS (
  SELECT model_version, backend, split, count(*) AS n,
         count(*) FILTER (WHERE true_level = predicted_level) AS correct,
         count(*) FILTER (WHERE true_level = 'normal' AND predicted_level = 'normal') AS tp0,
         count(*) FILTER (WHERE true_level = 'normal') AS t0, count(*) FILTER (WHERE predicted_level = 'normal') AS p0,
         count(*) FILTER (WHERE true_level = 'atenção' AND predicted_level = 'atenção') AS tp1,
         count(*) FILTER (WHERE true_level = 'atenção') AS t1, count(*) FILTER (WHERE predicted_level = 'atenção') AS p1,
         count(*) FILTER (WHERE true_level = 'urgente' AND predicted_level = 'urgente') AS tp2,
         count(*) FILTER (WHERE true_level = 'urgente') AS t2, count(*) FILTER (WHERE predicted_level = 'urgente') AS p2
  FROM backend_predictions WHERE predicted_level IS NOT NULL
  GROUP BY model_version, backend, split
),
per AS (
  SELECT *,
    coalesce(tp0 / nullif(CAST(p0 AS DOUBLE), 0), 0) AS pr0, coalesce(tp0 / nullif(CAST(t0 AS DOUBLE), 0), 0) AS re0,
    coalesce(tp1 / nullif(CAST(p1 AS DOUBLE), 0), 0) AS pr1, coalesce(tp1 / nullif(CAST(t1 AS DOUBLE), 0), 0) AS re1,
    coalesce(tp2 / nullif(CAST(p2 AS DOUBLE), 0), 0) AS pr2, coalesce(tp2 / nullif(CAST(t2 AS DOUBLE), 0), 0) AS re2
  FROM stats
),
f AS (
  SELECT *,
    CASE WHEN pr0 + re0 > 0 THEN 2 * pr0 * re0 / (pr0 + re0) ELSE 0 END AS f0,
    CASE WHEN pr1 + re1 > 0 THEN 2 * pr1 * re1 / (pr1 + re1) ELSE 0 END AS f1_,
    CASE WHEN pr2 + re2 > 0 THEN 2 * pr2 * re2 / (pr2 + re2) ELSE 0 END AS f2
  FROM per
),
summary AS (
  SELECT model_version, backend, split, n,
    round(CAST(correct AS DOUBLE) / n, 4) AS accuracy,
    round((CASE WHEN t0 > 0 THEN re0 ELSE 0 END + CASE WHEN t1 > 0 THEN re1 ELSE 0 END + CASE WHEN t2 > 0 THEN re2 ELSE 0 END)
          / nullif((t0 > 0)::INT + (t1 > 0)::INT + (t2 > 0)::INT, 0), 4) AS balanced_accuracy,
    round((CASE WHEN t0 + p0 > 0 THEN pr0 ELSE 0 END + CASE WHEN t1 + p1 > 0 THEN pr1 ELSE 0 END + CASE WHEN t2 + p2 > 0 THEN pr2 ELSE 0 END)
          / nullif((t0 + p0 > 0)::INT + (t1 + p1 > 0)::INT + (t2 + p2 > 0)::INT, 0), 4) AS macro_precision,
    round((CASE WHEN t0 + p0 > 0 THEN re0 ELSE 0 END + CASE WHEN t1 + p1 > 0 THEN re1 ELSE 0 END + CASE WHEN t2 + p2 > 0 THEN re2 ELSE 0 END)
          / nullif((t0 + p0 > 0)::INT + (t1 + p1 > 0)::INT + (t2 + p2 > 0)::INT, 0), 4) AS macro_recall,
    round((CASE WHEN t0 + p0 > 0 THEN f0 ELSE 0 END + CASE WHEN t1 + p1 > 0 THEN f1_ ELSE 0 END + CASE WHEN t2 + p2 > 0 THEN f2 ELSE 0 END)
          / nullif((t0 + p0 > 0)::INT + (t1 + p1 > 0)::INT + (t2 + p2 > 0)::INT, 0), 4) AS macro_f1,
    re2 AS urgent_recall
  FROM f
)
SELECT model_version, backend, split, 'normal' AS class_name, pr0 AS precision, re0 AS recall, f0 AS f1, t0 AS support FROM f
UNION ALL SELECT model_version, backend, split, 'atenção', pr1, re1, f1_, t1 FROM f
UNION ALL SELECT model_version, backend, split, 'urgente', pr2, re2, f2, t2 FROM f
UNION ALL SELECT model_version, backend, split, 'macro avg', (pr0 + pr1 + pr2) / 3, (re0 + re1 + re2) / 3, (f0 + f1_ + f2) / 3, t0 + t1 + t2 FROM f
UNION ALL SELECT model_version, backend, split, 'weighted avg',
  coalesce((pr0 * t0 + pr1 * t1 + pr2 * t2) / nullif(CAST(t0 + t1 + t2 AS DOUBLE), 0), 0),
  coalesce((re0 * t0 + re1 * t1 + re2 * t2) / nullif(CAST(t0 + t1 + t2 AS DOUBLE), 0), 0),
  coalesce((f0 * t0 + f1_ * t1 + f2 * t2) / nullif(CAST(t0 + t1 + t2 AS DOUBLE), 0), 0), t0 + t1 + t2 FROM f
