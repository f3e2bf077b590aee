WITH
-- include: _advanced_code
, c AS (SELECT CAST(count(CASE WHEN saps_ii_score > 40 THEN 1 END) AS BIGINT) AS s,
               CAST(count(CASE WHEN age_hr_interaction > 0 THEN 1 END) AS BIGINT) AS i FROM adv)
SELECT 'score' AS cohort, 40.0 AS threshold, s AS rows, CAST(51 AS BIGINT) AS min_rows, s >= 51 AS trainable FROM c
UNION ALL
SELECT 'interaction', 0.0, i, CAST(100 AS BIGINT), i >= 100 FROM c
