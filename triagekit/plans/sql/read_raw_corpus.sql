-- Both raw files, tagged with their origin, with the condition name attached.
SELECT 'train' AS origin, t.line_no, t.condition_label, n.condition_name, t.medical_abstract
FROM abstracts_train t LEFT JOIN condition_names n ON t.condition_label = n.condition_label
UNION ALL
SELECT 'test' AS origin, t.line_no, t.condition_label, n.condition_name, t.medical_abstract
FROM abstracts_test t LEFT JOIN condition_names n ON t.condition_label = n.condition_label
