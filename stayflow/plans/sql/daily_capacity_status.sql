WITH
-- include: _forecast
SELECT careunit, as_of, day_from_now, date,
  CASE WHEN prob_over_capacity > 10 THEN 'CRITICAL' WHEN prob_at_capacity > 15 THEN 'HIGH RISK'
       WHEN prob_near_capacity > 30 THEN 'WATCH' ELSE 'OK' END AS status
FROM fc WHERE scenario = 'Base Case'
