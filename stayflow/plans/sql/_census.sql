-- include: _unit_stays
, asof_times AS (SELECT CAST(generate_series AS TIMESTAMP) AS as_of FROM generate_series(TIMESTAMP '2021-02-01', TIMESTAMP '2023-12-01', INTERVAL 1 MONTH)),
census AS (
  SELECT us.careunit, a.as_of, us.hadm_id, us.admit_dt,
    (epoch_us(a.as_of) - epoch_us(us.admit_dt)) / 86400000000.0 AS days_in_unit,
    us.admit_dt + to_microseconds(CAST(trunc(us.predicted_median_los * 86400000000.0) AS BIGINT)) AS predicted_discharge,
    greatest(0.0, us.predicted_median_los - (epoch_us(a.as_of) - epoch_us(us.admit_dt)) / 86400000000.0) AS predicted_remaining_los
  FROM us JOIN asof_times a ON us.admit_dt <= a.as_of AND a.as_of < us.disch_dt)
