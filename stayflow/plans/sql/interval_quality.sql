WITH
-- include: _intervals
SELECT hadm_id, primary_diagnosis, model_used, p10, p50, p90, p10 = p90 AS collapsed, (p10 > p50 OR p50 > p90) AS crossed FROM iv
