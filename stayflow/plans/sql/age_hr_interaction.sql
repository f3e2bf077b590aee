WITH
-- include: _stays
, hr AS (
  SELECT s.hadm_id, avg(c.valuenum) AS avg_heart_rate
  FROM stays s JOIN chartevents c ON c.hadm_id = s.hadm_id
   AND c.charttime BETWEEN s.admit_dt AND s.admit_dt + INTERVAL 24 HOUR
  WHERE c.itemid IN (220045, 211) GROUP BY s.hadm_id)
SELECT s.hadm_id, p.anchor_age, h.avg_heart_rate,
       CASE WHEN h.avg_heart_rate IS NULL THEN 0.0 ELSE p.anchor_age * abs(h.avg_heart_rate - 75) END AS age_hr_interaction
FROM stays s JOIN patients p ON p.subject_id = s.subject_id LEFT JOIN hr h ON h.hadm_id = s.hadm_id
