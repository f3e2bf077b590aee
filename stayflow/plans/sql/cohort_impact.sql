WITH
-- include: _unit_stays
SELECT careunit, CAST(count(*) AS BIGINT) AS patients, sum(predicted_median_los) AS patient_days_p50,
  sum(predicted_p90_los) AS patient_days_p90, sum(predicted_median_los) * any_value(daily_cost) AS total_cost_p50,
  sum(predicted_p90_los) * any_value(daily_cost) AS total_cost_p90, avg(predicted_median_los) AS mean_los,
  quantile_cont(predicted_median_los, 0.5) AS median_los, any_value(currency) AS currency
FROM us GROUP BY careunit
