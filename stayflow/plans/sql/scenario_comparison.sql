WITH
-- include: _forecast
SELECT careunit, as_of, scenario, avg(mean_occupancy) AS avg_occupancy, max(p90_occupancy) AS max_occupancy,
       CAST(count(CASE WHEN prob_at_capacity > 15 THEN 1 END) AS BIGINT) AS high_risk_days
FROM fc GROUP BY 1, 2, 3
