WITH
-- include: _readmission_features
, pr AS (SELECT *, least(greatest(0, CAST(trunc(coalesce(CAST(anchor_age AS DOUBLE) / 10.0 + 4.0 * CAST(procedure_count AS DOUBLE) + 8.0 * max_creatinine - min_hemoglobin, 25.0)) AS INTEGER)), 63) / 64.0 AS p FROM rf)
SELECT hadm_id, primary_diagnosis, p AS readmission_probability, CAST(round_even(p * 100, 0) AS INTEGER) AS probability_pct,
  CASE WHEN p >= 0.35 THEN 'Likely Readmit' ELSE 'No Readmit' END AS predicted_outcome
FROM pr
