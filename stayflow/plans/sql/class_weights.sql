WITH
-- include: _stratified
, c AS (SELECT was_readmitted_in_30_days AS label, CAST(count(*) AS BIGINT) AS rows FROM split WHERE split = 'train' GROUP BY 1)
SELECT label, rows, CASE WHEN label = 1 THEN (SELECT rows FROM c WHERE label = 0) / rows ELSE 1.0 END AS weight FROM c
