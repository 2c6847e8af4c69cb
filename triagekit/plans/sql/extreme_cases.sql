-- The 10 highest and 10 lowest urgent scores, ties by row_no.
SELECT 'highest' AS side, CAST(r AS INTEGER) AS rank, row_no, medical_abstract, urgent_score, nonurgent_score, triage_level
FROM (SELECT *, row_number() OVER (ORDER BY urgent_score DESC, row_no ASC) AS r FROM pseudolabel_checkpoint
      WHERE urgent_score IS NOT NULL) WHERE r <= 10
UNION ALL
SELECT 'lowest' AS side, CAST(r AS INTEGER) AS rank, row_no, medical_abstract, urgent_score, nonurgent_score, triage_level
FROM (SELECT *, row_number() OVER (ORDER BY urgent_score ASC, row_no ASC) AS r FROM pseudolabel_checkpoint
      WHERE urgent_score IS NOT NULL) WHERE r <= 10
