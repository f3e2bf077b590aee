-- include: _los_features_code
, adv AS (
  SELECT *, greatest(0, CAST(trunc(coalesce(CAST(anchor_age AS DOUBLE) / 10.0 + 4.0 * CAST(procedure_count AS DOUBLE) + 8.0 * max_creatinine - min_hemoglobin, 25.0)) AS INTEGER)) AS saps_ii_score
  FROM feat)
