-- Rows and texts per labelling setting, and texts also labelled under another setting.
WITH per_text AS (
  SELECT medical_abstract, count(DISTINCT (pseudolabel_model, pseudolabel_threshold, max_length)) AS n_settings
  FROM pseudolabel_checkpoint GROUP BY medical_abstract
)
SELECT pseudolabel_model, pseudolabel_threshold, max_length, count(*) AS n_rows,
       count(DISTINCT c.medical_abstract) AS n_texts,
       count(DISTINCT CASE WHEN p.n_settings > 1 THEN c.medical_abstract END) AS n_texts_other_settings
FROM pseudolabel_checkpoint c JOIN per_text p ON c.medical_abstract = p.medical_abstract
GROUP BY pseudolabel_model, pseudolabel_threshold, max_length
