WITH
-- include: _stays
SELECT s.hadm_id,
  min(CASE WHEN c.itemid = 220045 THEN c.valuenum END) AS min_hr,
  max(CASE WHEN c.itemid = 220045 THEN c.valuenum END) AS max_hr,
  min(CASE WHEN c.itemid = 220210 THEN c.valuenum END) AS min_sbp,
  max(CASE WHEN c.itemid = 220210 THEN c.valuenum END) AS max_sbp,
  max(CASE WHEN c.itemid = 220277 THEN c.valuenum END) AS max_temp_c
FROM stays s JOIN chartevents c ON c.hadm_id = s.hadm_id
 AND c.charttime BETWEEN s.admit_dt AND s.admit_dt + INTERVAL 24 HOUR
WHERE c.itemid IN (220045, 220210, 220277) GROUP BY s.hadm_id
