WITH
-- include: _scored
, banded AS (SELECT *,
-- include: _risk_band_expr
  AS risk_category FROM scored),
agg AS (SELECT risk_category, CAST(count(*) AS BIGINT) AS n_rows, avg(predicted_median_los) AS mean_los
        FROM banded WHERE risk_category IS NOT NULL GROUP BY risk_category)
SELECT risk_category, n_rows, 100.0 * n_rows / sum(n_rows) OVER () AS pct, mean_los FROM agg
