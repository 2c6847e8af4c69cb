-- Count, mean, sample deviation, min, linear percentiles and max of characters and words in the training file.
WITH v AS (
  SELECT CAST(length(coalesce(medical_abstract, '')) AS DOUBLE) AS n_chars,
         CAST(len(regexp_extract_all(coalesce(medical_abstract, ''), '[\p{L}\p{N}_]+')) AS DOUBLE) AS n_words
  FROM abstracts_train
),
long AS (
  SELECT 'n_chars' AS measure, n_chars AS x FROM v UNION ALL SELECT 'n_words' AS measure, n_words AS x FROM v
)
SELECT measure, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.05) AS p05, quantile_cont(x, 0.50) AS p50, quantile_cont(x, 0.95) AS p95,
       quantile_cont(x, 0.99) AS p99, max(x) AS max
FROM long GROUP BY measure
