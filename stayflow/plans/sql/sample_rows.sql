WITH
-- include: _advanced_code
SELECT hadm_id, primary_diagnosis, saps_ii_score, length_of_stay_days, anchor_age FROM adv
ORDER BY
-- include: _u
, hadm_id, primary_diagnosis NULLS FIRST LIMIT 100
