WITH c AS (SELECT count(*) AS n, count(CASE WHEN itemid IN (220045, 211) THEN 1 END) AS a,
                  count(CASE WHEN itemid IN (220045, 211, 220210, 220277) THEN 1 END) AS b FROM chartevents),
l AS (SELECT count(*) AS n, count(CASE WHEN itemid IN (50912, 51222) THEN 1 END) AS a,
             count(CASE WHEN itemid IN (50882, 50821) THEN 1 END) AS b FROM labevents),
r AS (SELECT 'chartevents_220045_211' AS check_name, n AS total_rows, a AS matching_rows FROM c
      UNION ALL SELECT 'chartevents_220045_211_220210_220277', n, b FROM c
      UNION ALL SELECT 'labevents_50912_51222', n, a FROM l
      UNION ALL SELECT 'labevents_50882_50821', n, b FROM l)
SELECT check_name, CAST(total_rows AS BIGINT) AS total_rows, CAST(matching_rows AS BIGINT) AS matching_rows,
  CASE WHEN total_rows = 0 THEN 'empty' WHEN matching_rows > 0 THEN 'present' ELSE 'absent' END AS verdict FROM r
