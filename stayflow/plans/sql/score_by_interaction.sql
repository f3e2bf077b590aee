WITH
-- include: _advanced_code
SELECT hadm_id, primary_diagnosis, age_hr_interaction,
  CASE WHEN age_hr_interaction > 1000 THEN 'Specialist' ELSE 'Generalist' END AS model_used,
  CASE WHEN age_hr_interaction > 1000
       THEN 1.0 + CAST(anchor_age AS DOUBLE) / 32.0 + CAST(procedure_count AS DOUBLE) / 4.0 + CAST(saps_ii_score AS DOUBLE) / 32.0
       ELSE 1.0 + CAST(anchor_age AS DOUBLE) / 32.0 + CAST(procedure_count AS DOUBLE) / 4.0 END AS predicted_los
FROM adv
