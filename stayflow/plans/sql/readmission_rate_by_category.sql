WITH
-- include: _readmission_features
, c AS (SELECT
-- include: _readmission_category_of_diagnosis
  AS category, was_readmitted_in_30_days FROM rf)
SELECT category, CAST(count(*) AS BIGINT) AS stays, CAST(sum(was_readmitted_in_30_days) AS BIGINT) AS readmitted,
       sum(was_readmitted_in_30_days) / count(*) AS rate
FROM c GROUP BY category
