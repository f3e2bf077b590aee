WITH
-- include: _stays
SELECT subject_id, hadm_id, admit_dt, disch_dt,
       lead(admit_dt) OVER (PARTITION BY subject_id ORDER BY admit_dt, hadm_id) AS next_admit_dt
FROM stays
