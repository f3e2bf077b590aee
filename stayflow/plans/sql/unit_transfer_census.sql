WITH
-- include: _unit_moves
, held AS (
    SELECT m.hadm_id, d.day, arg_max(struct_pack(unit := m.careunit), struct_pack(a := m.intime, b := coalesce(m.transfer_id, 0))) AS at_midnight
    FROM moves m JOIN (SELECT DISTINCT day FROM unit_days) d ON m.intime <= CAST(d.day AS TIMESTAMP) AND CAST(d.day AS TIMESTAMP) < m.outtime
    GROUP BY m.hadm_id, d.day),
counts AS (SELECT at_midnight.unit AS careunit, day, count(*) AS n FROM held GROUP BY ALL)
SELECT u.careunit, u.day, coalesce(n, 0) AS in_house, u.total_beds,
       CASE WHEN u.total_beds <> 0 THEN 100.0 * coalesce(n, 0) / u.total_beds END AS occupancy_pct, coalesce(n, 0) > u.total_beds AS over_capacity
FROM unit_days u LEFT JOIN counts c ON c.careunit = u.careunit AND c.day = u.day
