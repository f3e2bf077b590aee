WITH
-- include: _stratified
, t AS (SELECT * FROM scoredr WHERE split = 'test'),
m AS (SELECT CAST(count(CASE WHEN p >= 0.5 AND was_readmitted_in_30_days = 1 THEN 1 END) AS BIGINT) AS tp,
             CAST(count(CASE WHEN p >= 0.5 AND was_readmitted_in_30_days <> 1 THEN 1 END) AS BIGINT) AS fp,
             CAST(count(CASE WHEN p < 0.5 AND was_readmitted_in_30_days <> 1 THEN 1 END) AS BIGINT) AS tn,
             CAST(count(CASE WHEN p < 0.5 AND was_readmitted_in_30_days = 1 THEN 1 END) AS BIGINT) AS fn FROM t)
SELECT tp, fp, tn, fn,
  CASE WHEN tp + fp + tn + fn > 0 THEN (tp + tn) / (tp + fp + tn + fn) END AS accuracy,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall
FROM m
