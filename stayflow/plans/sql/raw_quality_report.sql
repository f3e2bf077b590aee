SELECT 'patients' AS table_name, 'subject_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(subject_id) AS BIGINT) AS null_count, CAST(count(DISTINCT subject_id) AS BIGINT) AS distinct_count, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM patients)) AS BIGINT) AS repeated_rows FROM patients
UNION ALL
SELECT 'patients' AS table_name, 'gender' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(gender) AS BIGINT) AS null_count, CAST(count(DISTINCT gender) AS BIGINT) AS distinct_count, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM patients)) AS BIGINT) AS repeated_rows FROM patients
UNION ALL
SELECT 'patients' AS table_name, 'anchor_age' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(anchor_age) AS BIGINT) AS null_count, CAST(count(DISTINCT anchor_age) AS BIGINT) AS distinct_count, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM patients)) AS BIGINT) AS repeated_rows FROM patients
UNION ALL
SELECT 'patients' AS table_name, 'anchor_year' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(anchor_year) AS BIGINT) AS null_count, CAST(count(DISTINCT anchor_year) AS BIGINT) AS distinct_count, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM patients)) AS BIGINT) AS repeated_rows FROM patients
UNION ALL
SELECT 'patients' AS table_name, 'anchor_year_group' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(anchor_year_group) AS BIGINT) AS null_count, CAST(count(DISTINCT anchor_year_group) AS BIGINT) AS distinct_count, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM patients)) AS BIGINT) AS repeated_rows FROM patients
UNION ALL
SELECT 'patients' AS table_name, 'dod' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(dod) AS BIGINT) AS null_count, CAST(count(DISTINCT dod) AS BIGINT) AS distinct_count, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM patients)) AS BIGINT) AS repeated_rows FROM patients
UNION ALL
SELECT 'admissions' AS table_name, 'subject_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(subject_id) AS BIGINT) AS null_count, CAST(count(DISTINCT subject_id) AS BIGINT) AS distinct_count, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM admissions)) AS BIGINT) AS repeated_rows FROM admissions
UNION ALL
SELECT 'admissions' AS table_name, 'hadm_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(hadm_id) AS BIGINT) AS null_count, CAST(count(DISTINCT hadm_id) AS BIGINT) AS distinct_count, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM admissions)) AS BIGINT) AS repeated_rows FROM admissions
UNION ALL
SELECT 'admissions' AS table_name, 'admit_dt' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(admit_dt) AS BIGINT) AS null_count, CAST(count(DISTINCT admit_dt) AS BIGINT) AS distinct_count, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM admissions)) AS BIGINT) AS repeated_rows FROM admissions
UNION ALL
SELECT 'admissions' AS table_name, 'disch_dt' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(disch_dt) AS BIGINT) AS null_count, CAST(count(DISTINCT disch_dt) AS BIGINT) AS distinct_count, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM admissions)) AS BIGINT) AS repeated_rows FROM admissions
UNION ALL
SELECT 'admissions' AS table_name, 'deathtime' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(deathtime) AS BIGINT) AS null_count, CAST(count(DISTINCT deathtime) AS BIGINT) AS distinct_count, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM admissions)) AS BIGINT) AS repeated_rows FROM admissions
UNION ALL
SELECT 'admissions' AS table_name, 'admission_type' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(admission_type) AS BIGINT) AS null_count, CAST(count(DISTINCT admission_type) AS BIGINT) AS distinct_count, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM admissions)) AS BIGINT) AS repeated_rows FROM admissions
UNION ALL
SELECT 'admissions' AS table_name, 'admit_provider_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(admit_provider_id) AS BIGINT) AS null_count, CAST(count(DISTINCT admit_provider_id) AS BIGINT) AS distinct_count, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM admissions)) AS BIGINT) AS repeated_rows FROM admissions
UNION ALL
SELECT 'admissions' AS table_name, 'admission_location' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(admission_location) AS BIGINT) AS null_count, CAST(count(DISTINCT admission_location) AS BIGINT) AS distinct_count, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM admissions)) AS BIGINT) AS repeated_rows FROM admissions
UNION ALL
SELECT 'admissions' AS table_name, 'discharge_location' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(discharge_location) AS BIGINT) AS null_count, CAST(count(DISTINCT discharge_location) AS BIGINT) AS distinct_count, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM admissions)) AS BIGINT) AS repeated_rows FROM admissions
UNION ALL
SELECT 'admissions' AS table_name, 'insurance' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(insurance) AS BIGINT) AS null_count, CAST(count(DISTINCT insurance) AS BIGINT) AS distinct_count, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM admissions)) AS BIGINT) AS repeated_rows FROM admissions
UNION ALL
SELECT 'admissions' AS table_name, 'language' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(language) AS BIGINT) AS null_count, CAST(count(DISTINCT language) AS BIGINT) AS distinct_count, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM admissions)) AS BIGINT) AS repeated_rows FROM admissions
UNION ALL
SELECT 'admissions' AS table_name, 'marital_status' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(marital_status) AS BIGINT) AS null_count, CAST(count(DISTINCT marital_status) AS BIGINT) AS distinct_count, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM admissions)) AS BIGINT) AS repeated_rows FROM admissions
UNION ALL
SELECT 'admissions' AS table_name, 'race' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(race) AS BIGINT) AS null_count, CAST(count(DISTINCT race) AS BIGINT) AS distinct_count, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM admissions)) AS BIGINT) AS repeated_rows FROM admissions
UNION ALL
SELECT 'admissions' AS table_name, 'edregtime' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(edregtime) AS BIGINT) AS null_count, CAST(count(DISTINCT edregtime) AS BIGINT) AS distinct_count, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM admissions)) AS BIGINT) AS repeated_rows FROM admissions
UNION ALL
SELECT 'admissions' AS table_name, 'edouttime' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(edouttime) AS BIGINT) AS null_count, CAST(count(DISTINCT edouttime) AS BIGINT) AS distinct_count, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM admissions)) AS BIGINT) AS repeated_rows FROM admissions
UNION ALL
SELECT 'admissions' AS table_name, 'hospital_expire_flag' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(hospital_expire_flag) AS BIGINT) AS null_count, CAST(count(DISTINCT hospital_expire_flag) AS BIGINT) AS distinct_count, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM admissions)) AS BIGINT) AS repeated_rows FROM admissions
UNION ALL
SELECT 'admissions' AS table_name, 'careunit' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(careunit) AS BIGINT) AS null_count, CAST(count(DISTINCT careunit) AS BIGINT) AS distinct_count, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM admissions)) AS BIGINT) AS repeated_rows FROM admissions
UNION ALL
SELECT 'diagnoses_icd' AS table_name, 'subject_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(subject_id) AS BIGINT) AS null_count, CAST(count(DISTINCT subject_id) AS BIGINT) AS distinct_count, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM diagnoses_icd)) AS BIGINT) AS repeated_rows FROM diagnoses_icd
UNION ALL
SELECT 'diagnoses_icd' AS table_name, 'hadm_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(hadm_id) AS BIGINT) AS null_count, CAST(count(DISTINCT hadm_id) AS BIGINT) AS distinct_count, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM diagnoses_icd)) AS BIGINT) AS repeated_rows FROM diagnoses_icd
UNION ALL
SELECT 'diagnoses_icd' AS table_name, 'seq_num' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(seq_num) AS BIGINT) AS null_count, CAST(count(DISTINCT seq_num) AS BIGINT) AS distinct_count, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM diagnoses_icd)) AS BIGINT) AS repeated_rows FROM diagnoses_icd
UNION ALL
SELECT 'diagnoses_icd' AS table_name, 'icd_code' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(icd_code) AS BIGINT) AS null_count, CAST(count(DISTINCT icd_code) AS BIGINT) AS distinct_count, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM diagnoses_icd)) AS BIGINT) AS repeated_rows FROM diagnoses_icd
UNION ALL
SELECT 'diagnoses_icd' AS table_name, 'icd_version' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(icd_version) AS BIGINT) AS null_count, CAST(count(DISTINCT icd_version) AS BIGINT) AS distinct_count, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM diagnoses_icd)) AS BIGINT) AS repeated_rows FROM diagnoses_icd
UNION ALL
SELECT 'procedures_icd' AS table_name, 'subject_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(subject_id) AS BIGINT) AS null_count, CAST(count(DISTINCT subject_id) AS BIGINT) AS distinct_count, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM procedures_icd)) AS BIGINT) AS repeated_rows FROM procedures_icd
UNION ALL
SELECT 'procedures_icd' AS table_name, 'hadm_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(hadm_id) AS BIGINT) AS null_count, CAST(count(DISTINCT hadm_id) AS BIGINT) AS distinct_count, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM procedures_icd)) AS BIGINT) AS repeated_rows FROM procedures_icd
UNION ALL
SELECT 'procedures_icd' AS table_name, 'seq_num' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(seq_num) AS BIGINT) AS null_count, CAST(count(DISTINCT seq_num) AS BIGINT) AS distinct_count, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM procedures_icd)) AS BIGINT) AS repeated_rows FROM procedures_icd
UNION ALL
SELECT 'procedures_icd' AS table_name, 'chartdate' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(chartdate) AS BIGINT) AS null_count, CAST(count(DISTINCT chartdate) AS BIGINT) AS distinct_count, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM procedures_icd)) AS BIGINT) AS repeated_rows FROM procedures_icd
UNION ALL
SELECT 'procedures_icd' AS table_name, 'icd_code' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(icd_code) AS BIGINT) AS null_count, CAST(count(DISTINCT icd_code) AS BIGINT) AS distinct_count, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM procedures_icd)) AS BIGINT) AS repeated_rows FROM procedures_icd
UNION ALL
SELECT 'procedures_icd' AS table_name, 'icd_version' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(icd_version) AS BIGINT) AS null_count, CAST(count(DISTINCT icd_version) AS BIGINT) AS distinct_count, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM procedures_icd)) AS BIGINT) AS repeated_rows FROM procedures_icd
UNION ALL
SELECT 'labevents' AS table_name, 'labevent_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(labevent_id) AS BIGINT) AS null_count, CAST(count(DISTINCT labevent_id) AS BIGINT) AS distinct_count, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM labevents)) AS BIGINT) AS repeated_rows FROM labevents
UNION ALL
SELECT 'labevents' AS table_name, 'subject_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(subject_id) AS BIGINT) AS null_count, CAST(count(DISTINCT subject_id) AS BIGINT) AS distinct_count, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM labevents)) AS BIGINT) AS repeated_rows FROM labevents
UNION ALL
SELECT 'labevents' AS table_name, 'hadm_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(hadm_id) AS BIGINT) AS null_count, CAST(count(DISTINCT hadm_id) AS BIGINT) AS distinct_count, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM labevents)) AS BIGINT) AS repeated_rows FROM labevents
UNION ALL
SELECT 'labevents' AS table_name, 'specimen_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(specimen_id) AS BIGINT) AS null_count, CAST(count(DISTINCT specimen_id) AS BIGINT) AS distinct_count, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM labevents)) AS BIGINT) AS repeated_rows FROM labevents
UNION ALL
SELECT 'labevents' AS table_name, 'itemid' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(itemid) AS BIGINT) AS null_count, CAST(count(DISTINCT itemid) AS BIGINT) AS distinct_count, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM labevents)) AS BIGINT) AS repeated_rows FROM labevents
UNION ALL
SELECT 'labevents' AS table_name, 'order_provider_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(order_provider_id) AS BIGINT) AS null_count, CAST(count(DISTINCT order_provider_id) AS BIGINT) AS distinct_count, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM labevents)) AS BIGINT) AS repeated_rows FROM labevents
UNION ALL
SELECT 'labevents' AS table_name, 'charttime' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(charttime) AS BIGINT) AS null_count, CAST(count(DISTINCT charttime) AS BIGINT) AS distinct_count, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM labevents)) AS BIGINT) AS repeated_rows FROM labevents
UNION ALL
SELECT 'labevents' AS table_name, 'storetime' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(storetime) AS BIGINT) AS null_count, CAST(count(DISTINCT storetime) AS BIGINT) AS distinct_count, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM labevents)) AS BIGINT) AS repeated_rows FROM labevents
UNION ALL
SELECT 'labevents' AS table_name, 'value' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(value) AS BIGINT) AS null_count, CAST(count(DISTINCT value) AS BIGINT) AS distinct_count, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM labevents)) AS BIGINT) AS repeated_rows FROM labevents
UNION ALL
SELECT 'labevents' AS table_name, 'valuenum' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(valuenum) AS BIGINT) AS null_count, CAST(count(DISTINCT valuenum) AS BIGINT) AS distinct_count, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM labevents)) AS BIGINT) AS repeated_rows FROM labevents
UNION ALL
SELECT 'labevents' AS table_name, 'valueuom' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(valueuom) AS BIGINT) AS null_count, CAST(count(DISTINCT valueuom) AS BIGINT) AS distinct_count, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM labevents)) AS BIGINT) AS repeated_rows FROM labevents
UNION ALL
SELECT 'labevents' AS table_name, 'ref_range_lower' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(ref_range_lower) AS BIGINT) AS null_count, CAST(count(DISTINCT ref_range_lower) AS BIGINT) AS distinct_count, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM labevents)) AS BIGINT) AS repeated_rows FROM labevents
UNION ALL
SELECT 'labevents' AS table_name, 'ref_range_upper' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(ref_range_upper) AS BIGINT) AS null_count, CAST(count(DISTINCT ref_range_upper) AS BIGINT) AS distinct_count, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM labevents)) AS BIGINT) AS repeated_rows FROM labevents
UNION ALL
SELECT 'labevents' AS table_name, 'flag' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(flag) AS BIGINT) AS null_count, CAST(count(DISTINCT flag) AS BIGINT) AS distinct_count, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM labevents)) AS BIGINT) AS repeated_rows FROM labevents
UNION ALL
SELECT 'labevents' AS table_name, 'priority' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(priority) AS BIGINT) AS null_count, CAST(count(DISTINCT priority) AS BIGINT) AS distinct_count, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM labevents)) AS BIGINT) AS repeated_rows FROM labevents
UNION ALL
SELECT 'labevents' AS table_name, 'comments' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(comments) AS BIGINT) AS null_count, CAST(count(DISTINCT comments) AS BIGINT) AS distinct_count, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM labevents)) AS BIGINT) AS repeated_rows FROM labevents
UNION ALL
SELECT 'chartevents' AS table_name, 'subject_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(subject_id) AS BIGINT) AS null_count, CAST(count(DISTINCT subject_id) AS BIGINT) AS distinct_count, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM chartevents)) AS BIGINT) AS repeated_rows FROM chartevents
UNION ALL
SELECT 'chartevents' AS table_name, 'hadm_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(hadm_id) AS BIGINT) AS null_count, CAST(count(DISTINCT hadm_id) AS BIGINT) AS distinct_count, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM chartevents)) AS BIGINT) AS repeated_rows FROM chartevents
UNION ALL
SELECT 'chartevents' AS table_name, 'stay_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(stay_id) AS BIGINT) AS null_count, CAST(count(DISTINCT stay_id) AS BIGINT) AS distinct_count, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM chartevents)) AS BIGINT) AS repeated_rows FROM chartevents
UNION ALL
SELECT 'chartevents' AS table_name, 'caregiver_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(caregiver_id) AS BIGINT) AS null_count, CAST(count(DISTINCT caregiver_id) AS BIGINT) AS distinct_count, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM chartevents)) AS BIGINT) AS repeated_rows FROM chartevents
UNION ALL
SELECT 'chartevents' AS table_name, 'charttime' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(charttime) AS BIGINT) AS null_count, CAST(count(DISTINCT charttime) AS BIGINT) AS distinct_count, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM chartevents)) AS BIGINT) AS repeated_rows FROM chartevents
UNION ALL
SELECT 'chartevents' AS table_name, 'storetime' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(storetime) AS BIGINT) AS null_count, CAST(count(DISTINCT storetime) AS BIGINT) AS distinct_count, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM chartevents)) AS BIGINT) AS repeated_rows FROM chartevents
UNION ALL
SELECT 'chartevents' AS table_name, 'itemid' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(itemid) AS BIGINT) AS null_count, CAST(count(DISTINCT itemid) AS BIGINT) AS distinct_count, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM chartevents)) AS BIGINT) AS repeated_rows FROM chartevents
UNION ALL
SELECT 'chartevents' AS table_name, 'value' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(value) AS BIGINT) AS null_count, CAST(count(DISTINCT value) AS BIGINT) AS distinct_count, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM chartevents)) AS BIGINT) AS repeated_rows FROM chartevents
UNION ALL
SELECT 'chartevents' AS table_name, 'valuenum' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(valuenum) AS BIGINT) AS null_count, CAST(count(DISTINCT valuenum) AS BIGINT) AS distinct_count, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM chartevents)) AS BIGINT) AS repeated_rows FROM chartevents
UNION ALL
SELECT 'chartevents' AS table_name, 'valueuom' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(valueuom) AS BIGINT) AS null_count, CAST(count(DISTINCT valueuom) AS BIGINT) AS distinct_count, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM chartevents)) AS BIGINT) AS repeated_rows FROM chartevents
UNION ALL
SELECT 'chartevents' AS table_name, 'warning' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(warning) AS BIGINT) AS null_count, CAST(count(DISTINCT warning) AS BIGINT) AS distinct_count, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM chartevents)) AS BIGINT) AS repeated_rows FROM chartevents
UNION ALL
SELECT 'd_icd_diagnoses' AS table_name, 'icd_code' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(icd_code) AS BIGINT) AS null_count, CAST(count(DISTINCT icd_code) AS BIGINT) AS distinct_count, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM d_icd_diagnoses)) AS BIGINT) AS repeated_rows FROM d_icd_diagnoses
UNION ALL
SELECT 'd_icd_diagnoses' AS table_name, 'icd_version' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(icd_version) AS BIGINT) AS null_count, CAST(count(DISTINCT icd_version) AS BIGINT) AS distinct_count, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM d_icd_diagnoses)) AS BIGINT) AS repeated_rows FROM d_icd_diagnoses
UNION ALL
SELECT 'd_icd_diagnoses' AS table_name, 'long_title' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(long_title) AS BIGINT) AS null_count, CAST(count(DISTINCT long_title) AS BIGINT) AS distinct_count, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM d_icd_diagnoses)) AS BIGINT) AS repeated_rows FROM d_icd_diagnoses
