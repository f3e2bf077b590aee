-- include: _los_features_title
, lbl0 AS (SELECT hadm_id, subject_id, admit_dt, disch_dt,
               lead(admit_dt) OVER (PARTITION BY subject_id ORDER BY admit_dt, hadm_id) AS next_admit_dt
        FROM stays),
lbl AS (SELECT hadm_id, CAST(CASE WHEN next_admit_dt IS NOT NULL AND next_admit_dt <= disch_dt + INTERVAL 720 HOUR THEN 1 ELSE 0 END AS INTEGER) AS was_readmitted_in_30_days FROM lbl0),
rf AS (
  SELECT f.subject_id, f.hadm_id, l.was_readmitted_in_30_days, f.gender, f.anchor_age, f.admission_type, f.insurance,
         f.primary_diagnosis, f.procedure_count, f.max_creatinine, f.min_hemoglobin, f.age_hr_interaction
  FROM feat f JOIN lbl l ON l.hadm_id = f.hadm_id)
