WITH
-- include: _scored
SELECT hadm_id, primary_diagnosis, saps_ii_score, predicted_median_los, predicted_p90_los
FROM scored ORDER BY hadm_id, primary_diagnosis NULLS FIRST LIMIT 10
