-- Rows, distinct/blank/duplicate texts, null cells, duplicate rows, null labels and classes per table.
SELECT 'abstracts_train' AS table_name, count(*) AS n_rows, count(DISTINCT medical_abstract) AS distinct_texts,
       sum((line_no IS NULL)::INT + (condition_label IS NULL)::INT + (medical_abstract IS NULL)::INT) AS null_cells,
       count(*) FILTER (WHERE medical_abstract IS NULL OR regexp_replace(medical_abstract, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = '') AS blank_texts,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT condition_label, medical_abstract FROM abstracts_train)) AS duplicate_rows,
       count(medical_abstract) - count(DISTINCT medical_abstract) AS duplicate_texts,
       count(*) FILTER (WHERE condition_label IS NULL) AS null_labels,
       count(DISTINCT condition_label) AS distinct_classes
FROM abstracts_train
UNION ALL
SELECT 'abstracts_test', count(*), count(DISTINCT medical_abstract),
       sum((line_no IS NULL)::INT + (condition_label IS NULL)::INT + (medical_abstract IS NULL)::INT),
       count(*) FILTER (WHERE medical_abstract IS NULL OR regexp_replace(medical_abstract, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = ''),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT condition_label, medical_abstract FROM abstracts_test)),
       count(medical_abstract) - count(DISTINCT medical_abstract),
       count(*) FILTER (WHERE condition_label IS NULL),
       count(DISTINCT condition_label)
FROM abstracts_test
UNION ALL
SELECT 'pseudolabel_checkpoint', count(*), count(DISTINCT medical_abstract),
       sum((row_no IS NULL)::INT + (medical_abstract IS NULL)::INT + (triage_level IS NULL)::INT + (urgent_score IS NULL)::INT
           + (nonurgent_score IS NULL)::INT + (confidence IS NULL)::INT + (binary_prediction IS NULL)::INT + (n_tokens IS NULL)::INT
           + (was_truncated IS NULL)::INT + (original_condition_labels IS NULL)::INT + (original_condition_names IS NULL)::INT
           + (original_splits IS NULL)::INT + (pseudolabel_model IS NULL)::INT + (pseudolabel_threshold IS NULL)::INT
           + (max_length IS NULL)::INT),
       count(*) FILTER (WHERE medical_abstract IS NULL OR regexp_replace(medical_abstract, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = ''),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (row_no) FROM pseudolabel_checkpoint)),
       count(medical_abstract) - count(DISTINCT medical_abstract),
       count(*) FILTER (WHERE triage_level IS NULL),
       count(DISTINCT triage_level)
FROM pseudolabel_checkpoint
