WITH
-- include: _advanced_code
SELECT hadm_id, primary_diagnosis, saps_ii_score,
-- include: _risk_band_expr
  AS risk_category
FROM adv
