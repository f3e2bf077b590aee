WITH
-- include: _advanced_code
, gq AS (SELECT length_of_stay_days AS a, 1.0 + CAST(anchor_age AS DOUBLE) / 32.0 + CAST(procedure_count AS DOUBLE) / 4.0 AS g
         FROM adv WHERE length_of_stay_days IS NOT NULL),
f(alpha, m) AS (VALUES (0.1, 0.5), (0.25, 0.75), (0.5, 1.0), (0.75, 1.5), (0.9, 2.0))
SELECT CAST(f.alpha AS DOUBLE) AS alpha, CAST(count(*) AS BIGINT) AS n_rows,
       avg(CASE WHEN gq.a <= gq.g * f.m THEN 1.0 ELSE 0.0 END) AS share_below
FROM gq, f GROUP BY f.alpha
