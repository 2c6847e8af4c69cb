-- Each prediction request once: the first failing check, else the decoded and stripped text.
WITH r AS (
  SELECT request_id, ts, body, CASE WHEN json_valid(body) THEN body END AS j FROM api_requests
  WHERE method = 'POST' AND endpoint = '/predict'
  QUALIFY row_number() OVER (PARTITION BY request_id) = 1
),
o AS (SELECT *, CASE WHEN json_type(j) = 'OBJECT' THEN j END AS obj FROM r),
v AS (
  SELECT *, json_type(obj, '$.text') AS text_type,
         CASE WHEN json_type(obj, '$.text') = 'VARCHAR'
              THEN regexp_replace(json_extract_string(obj, '$.text'), '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END AS t
  FROM o
),
c AS (
  SELECT request_id, ts, t,
    CASE WHEN body IS NULL THEN 'missing_body'
         WHEN obj IS NULL THEN 'malformed_json'
         WHEN text_type IS NULL OR text_type = 'NULL' THEN 'missing_text'
         WHEN text_type <> 'VARCHAR' THEN 'not_a_string'
         WHEN t = '' THEN 'empty_text'
    END AS reason
  FROM v
)
SELECT request_id, ts, reason IS NULL AS valid, reason, CASE WHEN reason IS NULL THEN t END AS text FROM c
