WITH
-- include: _stays
SELECT s.hadm_id, s.admit_dt, c.charttime, c.itemid, c.valuenum
FROM stays s JOIN chartevents c ON c.hadm_id = s.hadm_id
 AND c.charttime BETWEEN s.admit_dt AND s.admit_dt + INTERVAL 24 HOUR
