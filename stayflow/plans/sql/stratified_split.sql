WITH
-- include: _stratified
SELECT hadm_id, primary_diagnosis, was_readmitted_in_30_days, split FROM split
