-- include: _readmission_features
, ru AS (SELECT *,
-- include: _u
  AS u FROM rf),
rk AS (SELECT *, row_number() OVER (PARTITION BY was_readmitted_in_30_days ORDER BY u, hadm_id, primary_diagnosis NULLS FIRST) AS rn,
              count(*) OVER (PARTITION BY was_readmitted_in_30_days) AS n FROM ru),
split AS (SELECT *, CASE WHEN rn <= floor(0.2 * n + 0.5) THEN 'test' ELSE 'train' END AS split FROM rk),
scoredr AS (SELECT *, least(greatest(0, CAST(trunc(coalesce(CAST(anchor_age AS DOUBLE) / 10.0 + 4.0 * CAST(procedure_count AS DOUBLE) + 8.0 * max_creatinine - min_hemoglobin, 25.0)) AS INTEGER)), 63) / 64.0 AS p FROM split)
