rq AS (SELECT DISTINCT * FROM requests),
rb AS (SELECT request_id, received_at, body,
              coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS is_object FROM rq),
chk AS (
  SELECT *, CASE WHEN NOT is_object THEN NULL ELSE concat_ws(', ',
      CASE WHEN json_type(body, '$.anchor_age') IS NULL THEN 'anchor_age' END,
      CASE WHEN json_type(body, '$.gender') IS NULL THEN 'gender' END,
      CASE WHEN json_type(body, '$.admission_type') IS NULL THEN 'admission_type' END,
      CASE WHEN json_type(body, '$.insurance') IS NULL THEN 'insurance' END,
      CASE WHEN json_type(body, '$.primary_diagnosis') IS NULL THEN 'primary_diagnosis' END,
      CASE WHEN json_type(body, '$.procedure_count') IS NULL THEN 'procedure_count' END,
      CASE WHEN json_type(body, '$.max_creatinine') IS NULL THEN 'max_creatinine' END,
      CASE WHEN json_type(body, '$.min_hemoglobin') IS NULL THEN 'min_hemoglobin' END,
      CASE WHEN json_type(body, '$.saps_ii_score') IS NULL THEN 'saps_ii_score' END) END AS missing
  FROM rb),
val AS (
  SELECT *, CAST(CASE WHEN NOT is_object OR missing <> '' THEN 400 ELSE 200 END AS INTEGER) AS status,
    CASE WHEN NOT is_object THEN 'Request must be JSON' WHEN missing <> '' THEN 'Missing required features: ' || missing END AS error
  FROM chk),
kv AS (
  SELECT v.*, k.key,
    CASE WHEN v.is_object THEN json_type(v.body, '$."' || k.key || '"') END AS t,
    CASE WHEN v.is_object THEN json_extract_string(v.body, '$."' || k.key || '"') END AS s
  FROM val v, (VALUES ('anchor_age'), ('gender'), ('admission_type'), ('insurance'), ('primary_diagnosis'), ('procedure_count'),
                      ('max_creatinine'), ('min_hemoglobin'), ('saps_ii_score'), ('avg_heart_rate'),
                      ('average_daily_patient_cost'), ('avg_daily_cost'), ('currency'), ('curr')) k(key)),
kvv AS (
  SELECT *,
    CASE WHEN t IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(s AS DOUBLE)
         WHEN t = 'VARCHAR' AND regexp_matches(regexp_replace(s, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
           THEN TRY_CAST(regexp_replace(s, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS num,
    CASE WHEN t = 'VARCHAR' THEN s WHEN t IS NULL OR t = 'NULL' THEN NULL ELSE s END AS txt,
    (t IS NULL OR t = 'NULL' OR (t IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(s AS DOUBLE) = 0) OR (t = 'VARCHAR' AND s = '')) AS falsy
  FROM kv),
fields AS (
  SELECT request_id, any_value(received_at) AS received_at, any_value(is_object) AS is_object, any_value(body) AS body,
    any_value(status) AS status, any_value(error) AS error,
    CAST(trunc(max(CASE WHEN key = 'anchor_age' THEN num END)) AS INTEGER) AS anchor_age,
    max(CASE WHEN key = 'gender' THEN txt END) AS gender,
    max(CASE WHEN key = 'admission_type' THEN txt END) AS admission_type,
    max(CASE WHEN key = 'insurance' THEN txt END) AS insurance,
    max(CASE WHEN key = 'primary_diagnosis' THEN txt END) AS primary_diagnosis,
    CAST(trunc(max(CASE WHEN key = 'procedure_count' THEN num END)) AS INTEGER) AS procedure_count,
    max(CASE WHEN key = 'max_creatinine' THEN num END) AS max_creatinine,
    max(CASE WHEN key = 'min_hemoglobin' THEN num END) AS min_hemoglobin,
    max(CASE WHEN key = 'saps_ii_score' THEN num END) AS saps_ii_score,
    max(CASE WHEN key = 'avg_heart_rate' THEN num END) AS avg_heart_rate,
    bool_and(CASE WHEN key = 'average_daily_patient_cost' THEN falsy END) AS f1,
    max(CASE WHEN key = 'average_daily_patient_cost' THEN num END) AS n1,
    bool_and(CASE WHEN key = 'avg_daily_cost' THEN falsy END) AS f2,
    max(CASE WHEN key = 'avg_daily_cost' THEN num END) AS n2,
    bool_and(CASE WHEN key = 'currency' THEN falsy END) AS f3,
    max(CASE WHEN key = 'currency' THEN txt END) AS c1,
    bool_and(CASE WHEN key = 'curr' THEN falsy END) AS f4,
    max(CASE WHEN key = 'curr' THEN txt END) AS c2
  FROM kvv GROUP BY request_id),
parsed AS (
  SELECT *, CASE WHEN NOT f1 THEN n1 WHEN NOT f2 THEN n2 END AS daily_cost,
         CASE WHEN NOT f1 THEN 'average_daily_patient_cost' WHEN NOT f2 THEN 'avg_daily_cost' END AS cost_key,
         CASE WHEN NOT f3 THEN c1 WHEN NOT f4 THEN c2 END AS currency
  FROM fields)
