WITH
-- include: _unit_stays
SELECT careunit, avg(predicted_median_los) AS mean_los, quantile_cont(predicted_median_los, 0.5) AS median_los,
  stddev_samp(predicted_median_los) AS std_los, quantile_cont(predicted_p90_los, 0.9) AS p90_los,
  CAST(count(*) AS BIGINT) AS total_patients
FROM us GROUP BY careunit
