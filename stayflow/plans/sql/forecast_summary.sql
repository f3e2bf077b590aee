WITH
-- include: _costs
, c AS (SELECT careunit, as_of, sum(expected_daily_cost) AS total_expected_cost, sum(p90_daily_cost) AS total_p90_cost, any_value(currency) AS currency FROM cp GROUP BY 1, 2),
a AS (SELECT careunit, as_of, count(CASE WHEN severity = 'CRITICAL' THEN 1 END) AS cr, count(CASE WHEN severity = 'HIGH' THEN 1 END) AS hi,
             count(CASE WHEN severity = 'MEDIUM' THEN 1 END) AS me FROM alerts GROUP BY 1, 2)
SELECT c.careunit, c.as_of, c.total_expected_cost, c.total_p90_cost, c.total_expected_cost / 7 AS avg_daily_cost,
  CAST(coalesce(a.cr, 0) AS BIGINT) AS critical_days, CAST(coalesce(a.hi, 0) AS BIGINT) AS high_days,
  CAST(coalesce(a.me, 0) AS BIGINT) AS medium_days, c.currency
FROM c LEFT JOIN a ON a.careunit = c.careunit AND a.as_of = c.as_of
