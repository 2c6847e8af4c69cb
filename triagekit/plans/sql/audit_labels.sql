-- Rows, null or NaN scores and levels outside the three-level domain.
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE urgent_score IS NULL OR isnan(urgent_score)) AS null_urgent,
       count(*) FILTER (WHERE nonurgent_score IS NULL OR isnan(nonurgent_score)) AS null_nonurgent,
       count(*) FILTER (WHERE confidence IS NULL OR isnan(confidence)) AS null_confidence,
       count(*) FILTER (WHERE triage_level IS NULL OR triage_level NOT IN ('normal', 'atenção', 'urgente')) AS invalid_level,
       (count(*) FILTER (WHERE urgent_score IS NULL OR isnan(urgent_score)) = 0
        AND count(*) FILTER (WHERE nonurgent_score IS NULL OR isnan(nonurgent_score)) = 0
        AND count(*) FILTER (WHERE confidence IS NULL OR isnan(confidence)) = 0
        AND count(*) FILTER (WHERE triage_level IS NULL OR triage_level NOT IN ('normal', 'atenção', 'urgente')) = 0) AS passed
FROM pseudolabel_checkpoint
