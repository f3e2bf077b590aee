WITH
-- include: _training_rows
SELECT hadm_id, primary_diagnosis, split, max_creatinine, max_creatinine_missing, min_hemoglobin, min_hemoglobin_missing, insurance FROM imp
