WITH
-- include: _stays
SELECT s.hadm_id, CAST(count(DISTINCT p.icd_code) AS BIGINT) AS procedure_count
FROM stays s LEFT JOIN procedures_icd p ON p.hadm_id = s.hadm_id GROUP BY s.hadm_id
