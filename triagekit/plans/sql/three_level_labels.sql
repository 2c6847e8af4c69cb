-- Levels re-derived from stored scores at 0.70, and whether they changed.
WITH r AS (
  SELECT row_no, urgent_score, nonurgent_score, triage_level,
         CASE WHEN urgent_score IS NULL OR nonurgent_score IS NULL OR isnan(urgent_score) OR isnan(nonurgent_score) THEN NULL
              WHEN urgent_score >= 0.70 THEN 'urgente' WHEN nonurgent_score >= 0.70 THEN 'normal' ELSE 'atenção' END AS new_level
  FROM pseudolabel_checkpoint
)
SELECT *, CASE WHEN new_level IS NULL THEN NULL ELSE new_level IS DISTINCT FROM triage_level END AS changed FROM r
