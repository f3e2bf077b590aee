WITH
-- include: _stays
SELECT subject_id, hadm_id, (epoch_us(disch_dt) - epoch_us(admit_dt)) / 86400000000.0 AS length_of_stay_days FROM stays
