WITH
-- include: _readmission_label
, st AS (SELECT *, CASE WHEN lag(was_readmitted_in_30_days) OVER (PARTITION BY subject_id ORDER BY admit_dt, hadm_id) = 1 THEN 0 ELSE 1 END AS nw FROM lbl),
ep AS (SELECT *, CAST(sum(nw) OVER (PARTITION BY subject_id ORDER BY admit_dt, hadm_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS episode_no FROM st)
SELECT subject_id, hadm_id, episode_no,
  CAST(row_number() OVER (PARTITION BY subject_id, episode_no ORDER BY admit_dt, hadm_id) AS INTEGER) AS stay_in_episode,
  CAST(count(*) OVER (PARTITION BY subject_id, episode_no) AS INTEGER) AS episode_stays
FROM ep
