-- Level counts per candidate threshold over one row per text of the v2 teacher at 512 tokens.
WITH rows AS (
  SELECT * FROM pseudolabel_checkpoint WHERE pseudolabel_model = 'triage-teacher-v2' AND max_length = 512
  QUALIFY row_number() OVER (PARTITION BY medical_abstract ORDER BY row_no) = 1
),
thresholds AS (SELECT * FROM (VALUES (0.60), (0.65), (0.70), (0.75), (0.80), (0.85)) v(t)),
levels AS (SELECT * FROM (VALUES ('normal'), ('atenção'), ('urgente')) v(triage_level)),
labeled AS (
  SELECT CAST(t AS DOUBLE) AS threshold,
         CASE WHEN urgent_score IS NULL OR nonurgent_score IS NULL OR isnan(urgent_score) OR isnan(nonurgent_score) THEN NULL
              WHEN urgent_score >= t THEN 'urgente' WHEN nonurgent_score >= t THEN 'normal' ELSE 'atenção' END AS lvl
  FROM rows, thresholds
)
SELECT CAST(th.t AS DOUBLE) AS threshold, l.triage_level,
       (SELECT count(*) FROM labeled x WHERE x.threshold = CAST(th.t AS DOUBLE) AND x.lvl = l.triage_level) AS n,
       coalesce(CAST((SELECT count(*) FROM labeled x WHERE x.threshold = CAST(th.t AS DOUBLE) AND x.lvl = l.triage_level) AS DOUBLE)
                / nullif((SELECT count(*) FROM rows), 0), 0.0) AS share
FROM thresholds th, levels l
