WITH
-- include: _stays
, ev AS (SELECT 'chartevents' AS table_name, hadm_id, charttime, storetime FROM chartevents
         UNION ALL SELECT 'labevents', hadm_id, charttime, storetime FROM labevents)
SELECT e.table_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(CASE WHEN e.storetime > e.charttime + INTERVAL 24 HOUR THEN 1 END) AS BIGINT) AS late_rows,
  max((epoch_us(e.storetime) - epoch_us(e.charttime)) / 3600000000.0) AS max_delay_hours,
  CAST(count(CASE WHEN s.hadm_id IS NULL THEN 1 END) AS BIGINT) AS unmatched_rows,
  CAST(count(CASE WHEN s.hadm_id IS NOT NULL AND (e.charttime < s.admit_dt OR e.charttime > s.disch_dt) THEN 1 END) AS BIGINT) AS out_of_stay_rows
FROM ev e LEFT JOIN stays s ON s.hadm_id = e.hadm_id GROUP BY e.table_name
