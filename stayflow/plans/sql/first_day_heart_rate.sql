WITH
-- include: _stays
SELECT s.hadm_id, avg(c.valuenum) AS avg_heart_rate
FROM stays s JOIN chartevents c ON c.hadm_id = s.hadm_id
 AND c.charttime BETWEEN s.admit_dt AND s.admit_dt + INTERVAL 24 HOUR
WHERE c.itemid IN (220045, 211) GROUP BY s.hadm_id
