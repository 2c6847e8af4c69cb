-- The five most confident rows of each level value, ties by row_no.
SELECT triage_level, CAST(r AS INTEGER) AS rank, row_no, medical_abstract, confidence, urgent_score
FROM (SELECT *, row_number() OVER (PARTITION BY triage_level ORDER BY confidence DESC, row_no ASC) AS r
      FROM pseudolabel_checkpoint WHERE confidence IS NOT NULL)
WHERE r <= 5
