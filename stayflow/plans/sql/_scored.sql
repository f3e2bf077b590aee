-- include: _advanced_title
, scored AS (
  SELECT subject_id, hadm_id, anchor_age, gender, admission_type, insurance, primary_diagnosis,
-- include: _serving_category_of_diagnosis
    AS diagnosis_category,
    saps_ii_score,
    CASE WHEN saps_ii_score > 40 THEN 'Specialist' ELSE 'Generalist' END AS model_used,
    greatest(0.0, CASE WHEN saps_ii_score > 40 THEN (1.0 + CAST(anchor_age AS DOUBLE) / 32.0 + CAST(procedure_count AS DOUBLE) / 4.0) + CAST(saps_ii_score AS DOUBLE) / 32.0
                       ELSE (1.0 + CAST(anchor_age AS DOUBLE) / 32.0 + CAST(procedure_count AS DOUBLE) / 4.0) END) AS predicted_median_los,
    greatest(0.0, 2 * ((1.0 + CAST(anchor_age AS DOUBLE) / 32.0 + CAST(procedure_count AS DOUBLE) / 4.0))) AS predicted_p90_los,
    length_of_stay_days AS actual_los, procedure_count, max_creatinine, min_hemoglobin, age_hr_interaction
  FROM adv)
