-- Raw texts (as stored) by their number of distinct non-null labels, with shares.
WITH rows AS (
  SELECT condition_label, medical_abstract FROM abstracts_train
  UNION ALL SELECT condition_label, medical_abstract FROM abstracts_test
),
per_text AS (
  SELECT medical_abstract, count(DISTINCT condition_label) AS n_labels FROM rows
  WHERE medical_abstract IS NOT NULL GROUP BY medical_abstract
)
SELECT CAST(n_labels AS BIGINT) AS n_labels, count(*) AS n_texts,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM per_text) AS share
FROM per_text GROUP BY n_labels
