WITH c AS (SELECT count(*) AS n, count(CASE WHEN itemid IN (220045, 211) THEN 1 END) AS m FROM chartevents),
v AS (SELECT n, m, CASE WHEN n = 0 THEN 'empty' WHEN m > 0 THEN 'present' ELSE 'absent' END AS verdict FROM c),
t AS (SELECT itemid, count(*) AS row_count FROM chartevents GROUP BY itemid),
r AS (SELECT *, row_number() OVER (ORDER BY row_count DESC, itemid) AS item_rank FROM t)
SELECT 'coverage' AS row_type, CAST(n AS BIGINT) AS total_rows, CAST(m AS BIGINT) AS matching_rows, verdict,
       CAST(NULL AS INTEGER) AS item_rank, CAST(NULL AS INTEGER) AS itemid, CAST(NULL AS BIGINT) AS row_count FROM v
UNION ALL
SELECT 'top_item', NULL, NULL, NULL, CAST(item_rank AS INTEGER), itemid, CAST(row_count AS BIGINT)
FROM r, v WHERE item_rank <= 10 AND v.verdict = 'absent'
