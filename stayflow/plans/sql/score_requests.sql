WITH
-- include: _requests
, sc AS (SELECT *, coalesce(saps_ii_score, 0.0) AS s, coalesce(daily_cost, 2500.0) AS rate,
                1.0 + coalesce(anchor_age, 0) / 32.0 + coalesce(procedure_count, 0) / 4.0 AS g FROM parsed),
pr AS (SELECT *, CASE WHEN s > 40 THEN 'Specialist' ELSE 'Generalist' END AS route,
              greatest(0.0, CASE WHEN s > 40 THEN g + s / 32.0 ELSE 0.5 * g END) AS p10,
              greatest(0.0, CASE WHEN s > 40 THEN g + s / 32.0 ELSE g END) AS p50,
              greatest(0.0, CASE WHEN s > 40 THEN g + s / 32.0 ELSE 2.0 * g END) AS p90 FROM sc)
SELECT request_id, status, error,
  CASE WHEN status = 200 THEN route END AS model_used,
  CASE WHEN status = 200 THEN s END AS saps_ii_score,
  CASE WHEN status = 200 THEN floor(p10 * 100 + 0.5) / 100 END AS predicted_los_p10_days,
  CASE WHEN status = 200 THEN floor(p50 * 100 + 0.5) / 100 END AS predicted_los_median_days,
  CASE WHEN status = 200 THEN floor(p90 * 100 + 0.5) / 100 END AS predicted_los_p90_days,
  CASE WHEN status = 200 THEN floor(p10 * rate * 100 + 0.5) / 100 END AS estimated_cost_p10,
  CASE WHEN status = 200 THEN floor(p50 * rate * 100 + 0.5) / 100 END AS estimated_cost_median,
  CASE WHEN status = 200 THEN floor(p90 * rate * 100 + 0.5) / 100 END AS estimated_cost_p90,
  CASE WHEN status = 200 THEN coalesce(currency, 'USD') END AS currency,
  CASE WHEN status = 200 THEN body END AS patient_details_received
FROM pr
