-- include: _forecast
, cp AS (
  SELECT f.careunit, f.as_of, f.day_from_now, f.date, f.mean_occupancy * u.daily_cost AS expected_daily_cost,
         f.p10_occupancy * u.daily_cost AS p10_daily_cost, f.p90_occupancy * u.daily_cost AS p90_daily_cost,
         sum(f.mean_occupancy * u.daily_cost) OVER (PARTITION BY f.careunit, f.as_of ORDER BY f.day_from_now) AS cumulative_cost,
         u.currency
  FROM fc f JOIN care_units u ON u.careunit = f.careunit WHERE f.scenario = 'Base Case'),
al AS (
  SELECT careunit, as_of, date,
    CASE WHEN prob_over_capacity > 10 THEN 'CRITICAL' WHEN prob_at_capacity > 15 THEN 'HIGH' WHEN prob_near_capacity > 30 THEN 'MEDIUM' END AS severity,
    CASE WHEN prob_over_capacity > 10 THEN prob_over_capacity WHEN prob_at_capacity > 15 THEN prob_at_capacity WHEN prob_near_capacity > 30 THEN prob_near_capacity END AS probability
  FROM fc WHERE scenario = 'Base Case'),
alerts AS (
  SELECT *, CAST(CAST(round(probability) AS BIGINT) AS VARCHAR) || CASE severity WHEN 'CRITICAL' THEN '% chance of exceeding capacity'
         WHEN 'HIGH' THEN '% chance of reaching capacity' ELSE '% chance of >90% occupancy' END AS message
  FROM al WHERE severity IS NOT NULL)
