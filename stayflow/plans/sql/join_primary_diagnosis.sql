WITH
-- include: _stays
, prim AS (SELECT DISTINCT hadm_id, icd_code, icd_version FROM diagnoses_icd WHERE seq_num = 1)
SELECT s.hadm_id, p.icd_code, p.icd_version, t.long_title
FROM stays s LEFT JOIN prim p ON p.hadm_id = s.hadm_id
LEFT JOIN (SELECT DISTINCT icd_code, icd_version, long_title FROM d_icd_diagnoses) t
  ON t.icd_code = p.icd_code AND t.icd_version = p.icd_version
