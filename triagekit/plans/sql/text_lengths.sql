-- Code points and words of every raw row; null text counts as empty.
SELECT 'train' AS origin, line_no, CAST(length(coalesce(medical_abstract, '')) AS BIGINT) AS n_chars,
       CAST(len(regexp_extract_all(coalesce(medical_abstract, ''), '[\p{L}\p{N}_]+')) AS BIGINT) AS n_words
FROM abstracts_train
UNION ALL
SELECT 'test' AS origin, line_no, CAST(length(coalesce(medical_abstract, '')) AS BIGINT) AS n_chars,
       CAST(len(regexp_extract_all(coalesce(medical_abstract, ''), '[\p{L}\p{N}_]+')) AS BIGINT) AS n_words
FROM abstracts_test
