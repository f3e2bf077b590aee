stays AS (SELECT DISTINCT * FROM admissions),
nxt AS (SELECT subject_id, hadm_id, admit_dt, disch_dt,
               lead(admit_dt) OVER (PARTITION BY subject_id ORDER BY admit_dt, hadm_id) AS next_admit_dt
        FROM stays),
lbl AS (SELECT *, CAST(CASE WHEN next_admit_dt IS NOT NULL AND next_admit_dt <= disch_dt + INTERVAL 720 HOUR THEN 1 ELSE 0 END AS INTEGER) AS was_readmitted_in_30_days FROM nxt)
