WITH
-- include: _scored
, q AS (SELECT diagnosis_category, quantile_cont(predicted_median_los, 0.25) AS q1, quantile_cont(predicted_median_los, 0.5) AS median,
               quantile_cont(predicted_median_los, 0.75) AS q3, CAST(count(*) AS BIGINT) AS n_rows
        FROM scored GROUP BY diagnosis_category),
b AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT b.diagnosis_category, b.q1, b.median, b.q3,
  min(CASE WHEN s.predicted_median_los >= b.lo THEN s.predicted_median_los END) AS whisker_low,
  max(CASE WHEN s.predicted_median_los <= b.hi THEN s.predicted_median_los END) AS whisker_high,
  CAST(count(CASE WHEN s.predicted_median_los < b.lo OR s.predicted_median_los > b.hi THEN 1 END) AS BIGINT) AS outliers,
  b.n_rows
FROM b JOIN scored s ON s.diagnosis_category = b.diagnosis_category
GROUP BY b.diagnosis_category, b.q1, b.median, b.q3, b.n_rows
