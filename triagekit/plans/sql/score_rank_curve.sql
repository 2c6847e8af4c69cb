-- Zero-based position of every scored row by urgent score, then row_no.
SELECT CAST(row_number() OVER (ORDER BY urgent_score ASC, row_no ASC) - 1 AS BIGINT) AS position, row_no, urgent_score, triage_level
FROM pseudolabel_checkpoint WHERE urgent_score IS NOT NULL
