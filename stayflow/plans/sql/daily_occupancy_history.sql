WITH
-- include: _stays
, days AS (SELECT CAST(generate_series AS DATE) AS day FROM generate_series(DATE '2021-01-01', DATE '2023-12-31', INTERVAL 1 DAY)),
cnt AS (SELECT s.careunit, d.day, count(*) AS n FROM stays s JOIN days d
        ON s.admit_dt <= CAST(d.day AS TIMESTAMP) AND CAST(d.day AS TIMESTAMP) < s.disch_dt GROUP BY 1, 2)
SELECT u.careunit, d.day, CAST(coalesce(c.n, 0) AS BIGINT) AS in_house,
       100.0 * coalesce(c.n, 0) / u.total_beds AS occupancy_pct, coalesce(c.n, 0) > u.total_beds AS over_capacity
FROM care_units u CROSS JOIN days d LEFT JOIN cnt c ON c.careunit = u.careunit AND c.day = d.day
