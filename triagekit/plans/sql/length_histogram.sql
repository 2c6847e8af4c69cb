-- Words per training abstract clipped at the integer part of the linear p99, in 45 equal-width bins.
WITH v AS (
  SELECT CAST(len(regexp_extract_all(coalesce(medical_abstract, ''), '[\p{L}\p{N}_]+')) AS DOUBLE) AS w FROM abstracts_train
),
u AS (SELECT floor(quantile_cont(w, 0.99)) AS u FROM v),
c AS (SELECT least(w, u) AS x FROM v, u),
b AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 45.0 AS width FROM c),
bins AS (
  SELECT CAST(i AS INTEGER) AS bin,
         CASE WHEN hi = lo THEN lo ELSE lo + i * width END AS lower,
         CASE WHEN hi = lo THEN lo ELSE lo + (i + 1) * width END AS upper,
         hi, lo
  FROM range(45) r(i), b
)
SELECT bins.bin, bins.lower, bins.upper,
       (SELECT count(*) FROM c WHERE
          CASE WHEN bins.hi = bins.lo THEN bins.bin = 0
               ELSE (c.x >= bins.lower AND c.x < bins.upper) OR (bins.bin = 44 AND c.x = bins.hi) END) AS n
FROM bins
