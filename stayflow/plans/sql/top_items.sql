WITH c AS (SELECT 'chartevents' AS table_name, itemid, count(*) AS row_count FROM chartevents GROUP BY itemid
           UNION ALL SELECT 'labevents', itemid, count(*) FROM labevents GROUP BY itemid),
r AS (SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY row_count DESC, itemid) AS item_rank FROM c)
SELECT table_name, CAST(item_rank AS INTEGER) AS item_rank, itemid, CAST(row_count AS BIGINT) AS row_count FROM r WHERE item_rank <= 10
