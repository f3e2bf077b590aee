WITH
-- include: _forecast
, b AS (SELECT * FROM fc WHERE scenario = 'Base Case'),
l AS (SELECT careunit, as_of, day_from_now, 'prob_near_capacity' AS measure, prob_near_capacity AS v FROM b
      UNION ALL SELECT careunit, as_of, day_from_now, 'prob_at_capacity', prob_at_capacity FROM b
      UNION ALL SELECT careunit, as_of, day_from_now, 'prob_over_capacity', prob_over_capacity FROM b)
SELECT careunit, as_of, measure,
  max(CASE WHEN day_from_now = 0 THEN v END) AS day_0, max(CASE WHEN day_from_now = 1 THEN v END) AS day_1,
  max(CASE WHEN day_from_now = 2 THEN v END) AS day_2, max(CASE WHEN day_from_now = 3 THEN v END) AS day_3,
  max(CASE WHEN day_from_now = 4 THEN v END) AS day_4, max(CASE WHEN day_from_now = 5 THEN v END) AS day_5,
  max(CASE WHEN day_from_now = 6 THEN v END) AS day_6
FROM l GROUP BY 1, 2, 3
