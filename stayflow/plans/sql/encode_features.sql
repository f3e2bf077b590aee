WITH
-- include: _training_rows
, lv AS (
  SELECT 0 AS ord, 'gender' AS input, gender AS v FROM imp WHERE split = 'train' GROUP BY gender
  UNION ALL SELECT 1, 'admission_type', admission_type FROM imp WHERE split = 'train' GROUP BY admission_type
  UNION ALL SELECT 2, 'insurance', insurance FROM imp WHERE split = 'train' GROUP BY insurance
  UNION ALL SELECT 3, 'diagnosis_category', diagnosis_category FROM imp WHERE split = 'train' GROUP BY diagnosis_category),
slots AS (SELECT input, v, row_number() OVER (ORDER BY ord, v) AS pos FROM lv),
names AS (SELECT list(input || '_' || v ORDER BY pos) AS n FROM slots),
onehot AS (
  SELECT z.hadm_id, z.primary_diagnosis,
    list(CASE WHEN (s.input = 'gender' AND z.gender = s.v) OR (s.input = 'admission_type' AND z.admission_type = s.v)
                OR (s.input = 'insurance' AND z.insurance = s.v) OR (s.input = 'diagnosis_category' AND z.diagnosis_category = s.v)
              THEN 1.0 ELSE 0.0 END ORDER BY s.pos) AS oh
  FROM z, slots s GROUP BY z.hadm_id, z.primary_diagnosis)
SELECT z.hadm_id, z.primary_diagnosis, z.split,
  list_concat([z.anchor_age_z, z.procedure_count_z, z.max_creatinine_z, z.min_hemoglobin_z, z.age_hr_interaction_z, z.saps_ii_score_z], o.oh) AS features,
  list_concat(['anchor_age', 'procedure_count', 'max_creatinine', 'min_hemoglobin', 'age_hr_interaction', 'saps_ii_score'], (SELECT n FROM names)) AS feature_names
FROM z JOIN onehot o ON o.hadm_id = z.hadm_id AND o.primary_diagnosis IS NOT DISTINCT FROM z.primary_diagnosis
