WITH
-- include: _scored
, banded AS (SELECT *,
-- include: _risk_band_expr
  AS risk_category FROM scored)
SELECT risk_category,
  floor(avg(predicted_median_los) * 100 + 0.5) / 100 AS mean_los,
  floor(stddev_samp(predicted_median_los) * 100 + 0.5) / 100 AS std_los,
  CAST(count(*) AS BIGINT) AS n_rows,
  floor(avg(saps_ii_score) * 100 + 0.5) / 100 AS mean_saps
FROM banded WHERE risk_category IS NOT NULL GROUP BY risk_category
