-- include: _scored
, ps AS (SELECT hadm_id, any_value(predicted_median_los) AS predicted_median_los, any_value(predicted_p90_los) AS predicted_p90_los
         FROM scored GROUP BY hadm_id),
us AS (SELECT ps.*, s.careunit, s.admit_dt, s.disch_dt, u.total_beds, u.daily_cost, u.currency
       FROM ps JOIN stays s ON s.hadm_id = ps.hadm_id JOIN care_units u ON u.careunit = s.careunit)
