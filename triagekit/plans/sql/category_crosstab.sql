-- Share of each level within each condition category; a row counts once per distinct category.
WITH cats AS (
  SELECT DISTINCT row_no, triage_level, unnest(string_split(original_condition_names, '|')) AS category
  FROM (SELECT row_number() OVER () AS row_no, * EXCLUDE (row_no) FROM pseudolabel_checkpoint)
  WHERE original_condition_names IS NOT NULL
),
levels AS (SELECT * FROM (VALUES ('normal'), ('atenção'), ('urgente')) v(lvl)),
totals AS (SELECT category, count(*) AS total FROM cats GROUP BY category)
SELECT t.category, l.lvl AS triage_level,
       (SELECT count(*) FROM cats c WHERE c.category = t.category AND c.triage_level = l.lvl) AS n,
       CAST((SELECT count(*) FROM cats c WHERE c.category = t.category AND c.triage_level = l.lvl) AS DOUBLE) / t.total AS share
FROM totals t, levels l
