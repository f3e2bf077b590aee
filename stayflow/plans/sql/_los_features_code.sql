stays AS (SELECT DISTINCT * FROM admissions),
base AS (
  SELECT s.subject_id, s.hadm_id, s.admit_dt, s.disch_dt, s.admission_type, s.insurance, p.gender, p.anchor_age
  FROM stays s JOIN patients p ON p.subject_id = s.subject_id),
diag AS (SELECT DISTINCT hadm_id, icd_code AS primary_diagnosis FROM diagnoses_icd WHERE seq_num = 1),
procs AS (SELECT hadm_id, count(DISTINCT icd_code) AS n FROM procedures_icd GROUP BY hadm_id),
labs AS (
  SELECT hadm_id,
         max(CASE WHEN itemid = 50912 THEN valuenum END) AS max_creatinine,
         min(CASE WHEN itemid = 51222 THEN valuenum END) AS min_hemoglobin
  FROM labevents WHERE hadm_id IS NOT NULL AND itemid IN (50912, 51222) GROUP BY hadm_id),
hr AS (
  SELECT s.hadm_id, avg(c.valuenum) AS avg_heart_rate
  FROM stays s JOIN chartevents c ON c.hadm_id = s.hadm_id
   AND c.charttime BETWEEN s.admit_dt AND s.admit_dt + INTERVAL 24 HOUR
  WHERE c.itemid IN (220045, 211) GROUP BY s.hadm_id),
feat AS (
  SELECT b.subject_id, b.hadm_id,
         (epoch_us(b.disch_dt) - epoch_us(b.admit_dt)) / 86400000000.0 AS length_of_stay_days,
         b.gender, b.anchor_age, b.admission_type, b.insurance, d.primary_diagnosis,
         CAST(coalesce(pr.n, 0) AS BIGINT) AS procedure_count, l.max_creatinine, l.min_hemoglobin,
         CASE WHEN h.avg_heart_rate IS NULL THEN 0.0 ELSE b.anchor_age * abs(h.avg_heart_rate - 75) END AS age_hr_interaction
  FROM base b LEFT JOIN diag d ON d.hadm_id = b.hadm_id LEFT JOIN procs pr ON pr.hadm_id = b.hadm_id
  LEFT JOIN labs l ON l.hadm_id = b.hadm_id LEFT JOIN hr h ON h.hadm_id = b.hadm_id)
