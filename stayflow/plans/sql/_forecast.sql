-- include: _census
, prof AS (SELECT careunit, avg(predicted_median_los) AS mean_los FROM us GROUP BY careunit),
dd AS (SELECT CAST(generate_series AS INTEGER) AS d FROM generate_series(0, 6)),
sc(scenario, mult) AS (VALUES ('Base Case', 1.0), ('Flu Season (+30%)', 1.3), ('Pandemic (+50%)', 1.5), ('Reduced Admits (-20%)', 0.8)),
res AS (SELECT c.careunit, c.as_of, dd.d, count(*) AS n FROM census c JOIN dd ON c.predicted_discharge >= c.as_of + dd.d * INTERVAL 1 DAY GROUP BY 1, 2, 3),
grid AS (
  SELECT u.careunit, u.total_beds, a.as_of, dd.d, sc.scenario, sc.mult,
         CAST(coalesce(r.n, 0) AS INTEGER) AS resident,
         greatest(coalesce(p.mean_los, 1.0), 1.0) AS m
  FROM care_units u CROSS JOIN asof_times a CROSS JOIN dd CROSS JOIN sc
  LEFT JOIN res r ON r.careunit = u.careunit AND r.as_of = a.as_of AND r.d = dd.d
  LEFT JOIN prof p ON p.careunit = u.careunit),
surv AS (SELECT g.careunit, g.as_of, g.d, g.scenario,
           1.0 + coalesce((SELECT sum(1 - (
-- include: _phi
           )) FROM (SELECT ln(a.a / g.m) / 0.6 AS z FROM generate_series(1, 6) a(a) WHERE a.a <= g.d)), 0.0) AS ssum
         FROM grid g),
mu AS (SELECT g.*, 0.1 * g.total_beds * g.mult * s.ssum AS mu FROM grid g JOIN surv s USING (careunit, as_of, d, scenario)),
pk AS (SELECT mu.*, k.k, sum(exp(-mu.mu + k.k * ln(mu.mu) - lgamma(k.k + 1))) OVER (PARTITION BY careunit, as_of, d, scenario ORDER BY k.k) AS cdf
       FROM mu, generate_series(0, 400) k(k)),
fc AS (
  SELECT careunit, as_of, d AS day_from_now, scenario, CAST(as_of + d * INTERVAL 1 DAY AS DATE) AS date,
    any_value(resident) + any_value(mu) AS mean_occupancy,
    any_value(resident) + min(CASE WHEN cdf >= 0.5 THEN k END) AS median_occupancy,
    any_value(resident) + min(CASE WHEN cdf >= 0.1 THEN k END) AS p10_occupancy,
    any_value(resident) + min(CASE WHEN cdf >= 0.9 THEN k END) AS p90_occupancy,
    sqrt(any_value(mu)) AS std_occupancy,
    100.0 * (1 - least(1.0, coalesce(max(CASE WHEN k = ceil(total_beds * 0.9 - resident) - 1 THEN cdf END), 0.0))) AS prob_near_capacity,
    100.0 * (1 - least(1.0, coalesce(max(CASE WHEN k = total_beds - resident - 1 THEN cdf END), 0.0))) AS prob_at_capacity,
    100.0 * (1 - least(1.0, coalesce(max(CASE WHEN k = total_beds - resident THEN cdf END), 0.0))) AS prob_over_capacity
  FROM pk GROUP BY careunit, as_of, d, scenario)
