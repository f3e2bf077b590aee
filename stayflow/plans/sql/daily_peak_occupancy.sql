-- Looks at every moment when anything may change.
WITH
-- include: _unit_moves
, instants AS (
    SELECT DISTINCT moment FROM (
        SELECT intime AS moment FROM moves UNION ALL SELECT outtime FROM moves UNION ALL SELECT CAST(day AS TIMESTAMP) FROM unit_days)
    WHERE moment >= TIMESTAMP '2021-01-01' AND moment < TIMESTAMP '2024-01-01'),
spans AS (SELECT moment, CAST(moment AS DATE) AS day, coalesce(lead(moment) OVER (ORDER BY moment), TIMESTAMP '2024-01-01') AS until FROM instants),
held AS (
    SELECT i.moment, m.hadm_id, arg_max(struct_pack(unit := m.careunit), struct_pack(a := m.intime, b := coalesce(m.transfer_id, 0))) AS place
    FROM moves m JOIN instants i ON m.intime <= i.moment AND i.moment < m.outtime
    GROUP BY i.moment, m.hadm_id),
counts AS (SELECT moment, place.unit AS careunit, count(*) AS n FROM held GROUP BY ALL),
levels AS (
    SELECT u.careunit, u.day, u.total_beds, s.moment, epoch_us(s.until) - epoch_us(s.moment) AS micros, coalesce(c.n, 0) AS n
    FROM unit_days u JOIN spans s ON s.day = u.day LEFT JOIN counts c ON c.moment = s.moment AND c.careunit = u.careunit)
SELECT careunit, day, max(n) AS peak_in_house, arg_max(moment, struct_pack(a := n, b := -epoch_us(moment))) AS peak_at,
       coalesce(sum(micros) FILTER (n > total_beds), 0) / 3600000000.0 AS hours_over
FROM levels GROUP BY careunit, day
