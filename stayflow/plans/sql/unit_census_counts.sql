WITH
-- include: _census
, cnt AS (SELECT careunit, as_of, count(*) AS n FROM census GROUP BY 1, 2)
SELECT u.careunit, a.as_of, CAST(coalesce(c.n, 0) AS BIGINT) AS in_house, u.total_beds,
       100.0 * coalesce(c.n, 0) / u.total_beds AS occupancy_pct
FROM care_units u CROSS JOIN asof_times a LEFT JOIN cnt c ON c.careunit = u.careunit AND c.as_of = a.as_of
