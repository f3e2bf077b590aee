WITH
-- include: _readmission_label
SELECT a.subject_id, a.hadm_id, CAST(count(b.hadm_id) AS BIGINT) AS prior_stays_365d,
       CAST(coalesce(sum(b.was_readmitted_in_30_days), 0) AS BIGINT) AS prior_readmissions_365d
FROM lbl a LEFT JOIN lbl b ON b.subject_id = a.subject_id
 AND (b.admit_dt < a.admit_dt OR (b.admit_dt = a.admit_dt AND b.hadm_id < a.hadm_id))
 AND b.admit_dt >= a.admit_dt - INTERVAL 365 DAY
GROUP BY a.subject_id, a.hadm_id
