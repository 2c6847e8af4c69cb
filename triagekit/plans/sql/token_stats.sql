-- Stand-in token counts (words + 2) of the distinct stripped texts and truncation at 512.
WITH rows AS (
  SELECT medical_abstract FROM abstracts_train UNION ALL SELECT medical_abstract FROM abstracts_test
),
texts AS (
  SELECT DISTINCT regexp_replace(medical_abstract, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t FROM rows WHERE medical_abstract IS NOT NULL
),
tokens AS (SELECT len(regexp_extract_all(t, '[\p{L}\p{N}_]+')) + 2 AS n_tokens FROM texts)
SELECT count(*) AS n_texts, count(*) FILTER (WHERE n_tokens > 512) AS n_truncated,
       CAST(count(*) FILTER (WHERE n_tokens > 512) AS DOUBLE) / count(*) AS truncated_share,
       avg(n_tokens) AS mean_tokens, CAST(max(n_tokens) AS BIGINT) AS max_tokens
FROM tokens
