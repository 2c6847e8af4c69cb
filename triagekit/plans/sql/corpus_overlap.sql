-- Distinct raw texts (as stored) only in train, in both files, only in test.
WITH a AS (SELECT DISTINCT medical_abstract AS t FROM abstracts_train WHERE medical_abstract IS NOT NULL),
     b AS (SELECT DISTINCT medical_abstract AS t FROM abstracts_test WHERE medical_abstract IS NOT NULL)
SELECT (SELECT count(*) FROM (SELECT t FROM a EXCEPT SELECT t FROM b)) AS train_only,
       (SELECT count(*) FROM (SELECT t FROM a INTERSECT SELECT t FROM b)) AS in_both,
       (SELECT count(*) FROM (SELECT t FROM b EXCEPT SELECT t FROM a)) AS test_only
