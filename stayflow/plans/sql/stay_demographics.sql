WITH
-- include: _stays
SELECT s.subject_id, s.hadm_id, s.admit_dt, s.disch_dt, s.admission_type, s.insurance, s.careunit,
       p.gender, p.anchor_age, p.dod
FROM stays s JOIN patients p ON p.subject_id = s.subject_id
