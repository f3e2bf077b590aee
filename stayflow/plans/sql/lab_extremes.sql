SELECT hadm_id,
       max(CASE WHEN itemid = 50912 THEN valuenum END) AS max_creatinine,
       min(CASE WHEN itemid = 51222 THEN valuenum END) AS min_hemoglobin
FROM labevents WHERE hadm_id IS NOT NULL AND itemid IN (50912, 51222) GROUP BY hadm_id
