WITH forecast AS (
-- include: occupancy_forecast
), history AS (
-- include: daily_occupancy_history
), compared AS (
    SELECT f.careunit, f.day_from_now, f.mean_occupancy - h.in_house AS error, h.in_house BETWEEN f.p10_occupancy AND f.p90_occupancy AS inside,
           f.prob_over_capacity / 100 AS chance, CAST(h.in_house > u.total_beds AS INTEGER) AS over_beds
    FROM forecast f JOIN history h ON h.careunit = f.careunit AND h.day = f.date JOIN care_units u ON u.careunit = f.careunit)
SELECT careunit, day_from_now, count(*) AS forecasts, avg(error) AS mean_error, avg(abs(error)) AS mae, 100.0 * avg(CAST(inside AS DOUBLE)) AS interval_pct,
       CAST(sum(over_beds) AS BIGINT) AS days_over, sum(chance) AS expected_days_over, avg((chance - over_beds) * (chance - over_beds)) AS brier_over
FROM compared GROUP BY careunit, day_from_now
