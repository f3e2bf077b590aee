WITH
-- include: _advanced_code
SELECT hadm_id, primary_diagnosis, CASE WHEN
-- include: _u
 < 0.2 THEN 'test' ELSE 'train' END AS split FROM adv
