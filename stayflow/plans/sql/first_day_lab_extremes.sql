WITH
-- include: _stays
SELECT s.hadm_id,
  max(CASE WHEN l.itemid = 50882 THEN l.valuenum END) AS max_bicarbonate,
  max(CASE WHEN l.itemid = 50821 THEN l.valuenum END) AS max_potassium
FROM stays s JOIN labevents l ON l.hadm_id = s.hadm_id
 AND l.charttime BETWEEN s.admit_dt AND s.admit_dt + INTERVAL 24 HOUR
WHERE l.itemid IN (50882, 50821) GROUP BY s.hadm_id
