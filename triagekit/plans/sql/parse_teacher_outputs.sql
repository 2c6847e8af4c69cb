-- Parsed teacher outputs: last score per class, prediction (ties urgent), confidence, level at 0.70.
WITH n AS (
  SELECT *, list_transform(items, lambda x: {'cls': CASE WHEN lower(regexp_replace(x.label, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) IN ('label_1', '1', 'urgent') THEN 'urgent'
                 WHEN lower(regexp_replace(x.label, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) IN ('label_0', '0', 'non-urgent', 'non_urgent', 'nonurgent') THEN 'non-urgent'
                 ELSE lower(regexp_replace(x.label, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) END, 'score': x.score}) AS norm FROM teacher_outputs
),
p AS (
  SELECT *, list_filter(norm, lambda x: x.cls = 'urgent')[-1] AS u, list_filter(norm, lambda x: x.cls = 'non-urgent')[-1] AS nu FROM n
),
ok AS (
  SELECT medical_abstract, teacher_model, scored_at, u.score AS urgent_score, nu.score AS nonurgent_score FROM p
  WHERE items IS NOT NULL AND len(items) > 0 AND u IS NOT NULL AND nu IS NOT NULL
    AND u.score IS NOT NULL AND nu.score IS NOT NULL AND NOT isnan(u.score) AND NOT isnan(nu.score)
)
SELECT medical_abstract, teacher_model, scored_at, urgent_score, nonurgent_score,
       CASE WHEN urgent_score >= nonurgent_score THEN 'urgent' ELSE 'non-urgent' END AS binary_prediction,
       greatest(urgent_score, nonurgent_score) AS confidence,
       CASE WHEN urgent_score >= 0.70 THEN 'urgente' WHEN nonurgent_score >= 0.70 THEN 'normal' ELSE 'atenção' END AS triage_level
FROM ok
