-- Teacher outputs without both classes' valid scores, with the first reason that applies.
WITH n AS (
  SELECT *, list_transform(items, lambda x: {'cls': CASE WHEN lower(regexp_replace(x.label, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) IN ('label_1', '1', 'urgent') THEN 'urgent'
                 WHEN lower(regexp_replace(x.label, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) IN ('label_0', '0', 'non-urgent', 'non_urgent', 'nonurgent') THEN 'non-urgent'
                 ELSE lower(regexp_replace(x.label, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) END, 'score': x.score}) AS norm FROM teacher_outputs
),
p AS (
  SELECT *, list_filter(norm, lambda x: x.cls = 'urgent')[-1] AS u, list_filter(norm, lambda x: x.cls = 'non-urgent')[-1] AS nu FROM n
),
r AS (
  SELECT medical_abstract, teacher_model, scored_at,
    CASE WHEN items IS NULL THEN 'null_items'
         WHEN len(items) = 0 THEN 'empty_items'
         WHEN u IS NULL THEN 'missing_urgent'
         WHEN nu IS NULL THEN 'missing_nonurgent'
         WHEN u.score IS NULL OR nu.score IS NULL THEN 'null_score'
         WHEN isnan(u.score) OR isnan(nu.score) THEN 'nan_score'
    END AS reject_reason
  FROM p
)
SELECT * FROM r WHERE reject_reason IS NOT NULL
