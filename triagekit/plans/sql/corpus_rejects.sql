-- Raw rows with text whose label is null or missing from the dictionary, with the reason.
WITH rows AS (
  SELECT 'train' AS origin, line_no, condition_label, medical_abstract FROM abstracts_train
  UNION ALL SELECT 'test' AS origin, line_no, condition_label, medical_abstract FROM abstracts_test
)
SELECT r.origin, r.line_no, r.condition_label,
       regexp_replace(r.medical_abstract, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS medical_abstract,
       CASE WHEN r.condition_label IS NULL THEN 'null_label' ELSE 'unknown_label' END AS reject_reason
FROM rows r LEFT JOIN condition_names n ON r.condition_label = n.condition_label
WHERE r.medical_abstract IS NOT NULL AND n.condition_name IS NULL
