known AS (SELECT DISTINCT hadm_id, careunit, admit_dt, disch_dt FROM admissions),
moves AS (
    SELECT DISTINCT t.hadm_id, t.transfer_id, t.careunit, t.intime, coalesce(t.outtime, s.disch_dt) AS outtime
    FROM transfers t JOIN known s ON s.hadm_id = t.hadm_id
    UNION ALL
    SELECT hadm_id, NULL, careunit, admit_dt, disch_dt FROM known WHERE hadm_id NOT IN (SELECT hadm_id FROM transfers)),
unit_days AS (
    SELECT careunit, total_beds, CAST(day AS DATE) AS day
    FROM care_units CROSS JOIN (SELECT unnest(generate_series(TIMESTAMP '2021-01-01', TIMESTAMP '2023-12-31', INTERVAL 1 DAY)) AS day))
