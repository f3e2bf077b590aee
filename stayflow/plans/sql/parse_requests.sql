WITH
-- include: _requests
SELECT request_id, received_at, is_object, anchor_age, gender, admission_type, insurance, primary_diagnosis,
       procedure_count, max_creatinine, min_hemoglobin, saps_ii_score, avg_heart_rate, daily_cost, currency
FROM parsed
