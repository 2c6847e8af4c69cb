-- The 15 'atenção' rows whose urgent score is nearest 0.5, ties by row_no.
SELECT CAST(r AS INTEGER) AS rank, row_no, medical_abstract, urgent_score, nonurgent_score, confidence, distance
FROM (SELECT *, abs(urgent_score - 0.5) AS distance,
             row_number() OVER (ORDER BY abs(urgent_score - 0.5) ASC, row_no ASC) AS r
      FROM pseudolabel_checkpoint WHERE triage_level = 'atenção' AND urgent_score IS NOT NULL)
WHERE r <= 15
