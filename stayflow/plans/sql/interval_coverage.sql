WITH
-- include: _intervals
SELECT CAST(count(*) AS BIGINT) AS n_rows,
  100.0 * avg(CASE WHEN actual_los BETWEEN p10 AND p90 THEN 1.0 ELSE 0.0 END) AS coverage_pct,
  avg(abs(actual_los - p50)) AS mae_p50, 80.0 AS target_pct
FROM iv WHERE actual_los IS NOT NULL AND p10 IS NOT NULL AND p50 IS NOT NULL AND p90 IS NOT NULL
