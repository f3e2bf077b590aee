-- include: _advanced_code
, gq AS (SELECT *, 1.0 + CAST(anchor_age AS DOUBLE) / 32.0 + CAST(procedure_count AS DOUBLE) / 4.0 AS g FROM adv),
iv AS (
  SELECT hadm_id, primary_diagnosis,
    CASE WHEN saps_ii_score > 40 THEN 'Specialist' ELSE 'Generalist' END AS model_used,
    greatest(0.0, CASE WHEN saps_ii_score > 40 THEN g + CAST(saps_ii_score AS DOUBLE) / 32.0 ELSE 0.5 * g END) AS p10,
    greatest(0.0, CASE WHEN saps_ii_score > 40 THEN g + CAST(saps_ii_score AS DOUBLE) / 32.0 ELSE g END) AS p50,
    greatest(0.0, CASE WHEN saps_ii_score > 40 THEN g + CAST(saps_ii_score AS DOUBLE) / 32.0 ELSE 2.0 * g END) AS p90,
    length_of_stay_days AS actual_los
  FROM gq)
