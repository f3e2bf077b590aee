WITH
-- include: _scored
SELECT diagnosis_category, avg(CASE WHEN actual_los IS NOT NULL AND predicted_median_los IS NOT NULL THEN abs(actual_los - predicted_median_los) END) AS mae,
  CAST(count(CASE WHEN actual_los IS NOT NULL AND predicted_median_los IS NOT NULL THEN 1 END) AS BIGINT) AS n_valid
FROM scored GROUP BY diagnosis_category
HAVING count(*) > 10 AND count(CASE WHEN actual_los IS NOT NULL AND predicted_median_los IS NOT NULL THEN 1 END) >= 1
