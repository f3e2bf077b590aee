WITH
-- include: _unit_stays
, ranked AS (
    SELECT careunit, predicted_median_los AS x, row_number() OVER (PARTITION BY careunit ORDER BY predicted_median_los) AS k,
           count(*) OVER (PARTITION BY careunit) AS n
    FROM us),
picked AS (
    SELECT r.careunit, p.percentile, r.x, r.n
    FROM ranked r JOIN (SELECT unnest([1, 5, 10, 25, 50, 75, 90, 95, 99]) AS percentile) p ON r.k = (p.percentile * r.n + 99) // 100)
SELECT p.careunit, p.percentile, p.x AS predicted_los, p.n AS n_stays,
       count(*) FILTER (r.x < p.x) AS n_below, count(*) FILTER (r.x <= p.x) AS n_at_or_below
FROM picked p JOIN ranked r ON r.careunit = p.careunit
GROUP BY p.careunit, p.percentile, p.x, p.n
