WITH
-- include: _unit_stays
, a AS (SELECT careunit, count(*) AS n, any_value(total_beds) AS beds, avg(predicted_median_los) AS mean_los,
               floor((epoch_us(max(admit_dt)) - epoch_us(min(admit_dt))) / 86400000000) AS d
        FROM us GROUP BY careunit)
SELECT careunit, CAST(0.1 * beds AS DOUBLE) AS typical_rate, CAST(n AS DOUBLE) / greatest(d, 1) AS data_rate,
       n / greatest(n * mean_los / (0.8 * 365 * beds), 365.0) AS heuristic_rate
FROM a
