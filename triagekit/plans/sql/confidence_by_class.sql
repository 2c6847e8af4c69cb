-- Count, mean, median, min and max confidence per level value.
SELECT triage_level, count(*) AS n, avg(confidence) AS mean_confidence, median(confidence) AS median_confidence,
       min(confidence) AS min_confidence, max(confidence) AS max_confidence
FROM pseudolabel_checkpoint GROUP BY triage_level
