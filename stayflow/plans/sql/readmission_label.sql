WITH
-- include: _readmission_label
SELECT hadm_id, was_readmitted_in_30_days FROM lbl
