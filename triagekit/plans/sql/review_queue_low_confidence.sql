-- The 15 least confident rows, ties by row_no.
SELECT CAST(r AS INTEGER) AS rank, row_no, medical_abstract, binary_prediction, urgent_score, nonurgent_score, confidence, n_tokens
FROM (SELECT *, row_number() OVER (ORDER BY confidence ASC, row_no ASC) AS r FROM pseudolabel_checkpoint
      WHERE confidence IS NOT NULL)
WHERE r <= 15
