-- Largest and smallest known condition of the training file (ties by name) and their ratio.
WITH counts AS (
  SELECT n.condition_name, count(*) AS n
  FROM abstracts_train t JOIN condition_names n ON t.condition_label = n.condition_label
  GROUP BY n.condition_name
),
big AS (SELECT condition_name, n FROM counts ORDER BY n DESC, condition_name ASC LIMIT 1),
small AS (SELECT condition_name, n FROM counts ORDER BY n ASC, condition_name ASC LIMIT 1)
SELECT big.condition_name AS largest, big.n AS n_largest, small.condition_name AS smallest, small.n AS n_smallest,
       CAST(big.n AS DOUBLE) / small.n AS ratio
FROM big, small
