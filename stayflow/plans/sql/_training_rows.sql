-- include: _advanced_title
, tr AS (SELECT *,
  CASE WHEN primary_diagnosis IS NULL THEN 'Other'
    WHEN contains(lower(primary_diagnosis), 'sepsis') OR contains(lower(primary_diagnosis), 'infection') OR contains(lower(primary_diagnosis), 'pneumonia') THEN 'Infection'
    WHEN contains(lower(primary_diagnosis), 'fracture') OR contains(lower(primary_diagnosis), 'injury') OR contains(lower(primary_diagnosis), 'trauma') THEN 'Injury'
    WHEN contains(lower(primary_diagnosis), 'cancer') OR contains(lower(primary_diagnosis), 'carcinoma') OR contains(lower(primary_diagnosis), 'leukemia') THEN 'Cancer'
    WHEN contains(lower(primary_diagnosis), 'heart failure') OR contains(lower(primary_diagnosis), 'cardiac') OR contains(lower(primary_diagnosis), 'myocardial') THEN 'Cardiovascular'
    WHEN contains(lower(primary_diagnosis), 'respiratory') OR contains(lower(primary_diagnosis), 'copd') OR contains(lower(primary_diagnosis), 'asthma') THEN 'Respiratory'
    ELSE 'Other' END AS diagnosis_category,
  CASE WHEN
-- include: _u
  < 0.2 THEN 'test' ELSE 'train' END AS split
  FROM adv),
train AS (SELECT * FROM tr WHERE split = 'train'),
med AS (SELECT quantile_cont(anchor_age, 0.5) AS anchor_age, quantile_cont(procedure_count, 0.5) AS procedure_count,
               quantile_cont(max_creatinine, 0.5) AS max_creatinine, quantile_cont(min_hemoglobin, 0.5) AS min_hemoglobin,
               quantile_cont(age_hr_interaction, 0.5) AS age_hr_interaction, quantile_cont(saps_ii_score, 0.5) AS saps_ii_score FROM train),
mo_g AS (SELECT gender AS v FROM train WHERE gender IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
mo_a AS (SELECT admission_type AS v FROM train WHERE admission_type IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
mo_i AS (SELECT insurance AS v FROM train WHERE insurance IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
mo_d AS (SELECT diagnosis_category AS v FROM train WHERE diagnosis_category IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
imp AS (
  SELECT tr.hadm_id, tr.primary_diagnosis, tr.split,
    CAST(coalesce(tr.anchor_age, med.anchor_age) AS DOUBLE) AS anchor_age, tr.anchor_age IS NULL AS anchor_age_missing,
    CAST(coalesce(tr.procedure_count, med.procedure_count) AS DOUBLE) AS procedure_count, tr.procedure_count IS NULL AS procedure_count_missing,
    coalesce(tr.max_creatinine, med.max_creatinine) AS max_creatinine, tr.max_creatinine IS NULL AS max_creatinine_missing,
    coalesce(tr.min_hemoglobin, med.min_hemoglobin) AS min_hemoglobin, tr.min_hemoglobin IS NULL AS min_hemoglobin_missing,
    coalesce(tr.age_hr_interaction, med.age_hr_interaction) AS age_hr_interaction, tr.age_hr_interaction IS NULL AS age_hr_interaction_missing,
    CAST(coalesce(tr.saps_ii_score, med.saps_ii_score) AS DOUBLE) AS saps_ii_score, tr.saps_ii_score IS NULL AS saps_ii_score_missing,
    coalesce(tr.gender, (SELECT v FROM mo_g)) AS gender, coalesce(tr.admission_type, (SELECT v FROM mo_a)) AS admission_type,
    coalesce(tr.insurance, (SELECT v FROM mo_i)) AS insurance, coalesce(tr.diagnosis_category, (SELECT v FROM mo_d)) AS diagnosis_category
  FROM tr, med),
st AS (SELECT avg(anchor_age) AS m1, stddev_pop(anchor_age) AS s1, avg(procedure_count) AS m2, stddev_pop(procedure_count) AS s2,
              avg(max_creatinine) AS m3, stddev_pop(max_creatinine) AS s3, avg(min_hemoglobin) AS m4, stddev_pop(min_hemoglobin) AS s4,
              avg(age_hr_interaction) AS m5, stddev_pop(age_hr_interaction) AS s5, avg(saps_ii_score) AS m6, stddev_pop(saps_ii_score) AS s6
       FROM imp WHERE split = 'train'),
z AS (
  SELECT imp.*,
    CASE WHEN s1 = 0 THEN 0.0 ELSE (anchor_age - m1) / s1 END AS anchor_age_z,
    CASE WHEN s2 = 0 THEN 0.0 ELSE (procedure_count - m2) / s2 END AS procedure_count_z,
    CASE WHEN s3 = 0 THEN 0.0 ELSE (max_creatinine - m3) / s3 END AS max_creatinine_z,
    CASE WHEN s4 = 0 THEN 0.0 ELSE (min_hemoglobin - m4) / s4 END AS min_hemoglobin_z,
    CASE WHEN s5 = 0 THEN 0.0 ELSE (age_hr_interaction - m5) / s5 END AS age_hr_interaction_z,
    CASE WHEN s6 = 0 THEN 0.0 ELSE (saps_ii_score - m6) / s6 END AS saps_ii_score_z
  FROM imp, st)
