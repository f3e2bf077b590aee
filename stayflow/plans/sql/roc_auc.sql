WITH
-- include: _stratified
, t AS (SELECT * FROM scoredr WHERE split = 'test'),
pos AS (SELECT p FROM t WHERE was_readmitted_in_30_days = 1),
neg AS (SELECT p FROM t WHERE was_readmitted_in_30_days = 0),
w AS (SELECT sum(CASE WHEN pos.p > neg.p THEN 1.0 WHEN pos.p = neg.p THEN 0.5 ELSE 0.0 END) AS wins FROM pos, neg)
SELECT CASE WHEN (SELECT count(*) FROM pos) > 0 AND (SELECT count(*) FROM neg) > 0
            THEN wins / ((SELECT count(*) FROM pos) * (SELECT count(*) FROM neg)) END AS auc,
       (SELECT CAST(count(*) AS BIGINT) FROM pos) AS positives, (SELECT CAST(count(*) AS BIGINT) FROM neg) AS negatives
FROM w
