stays AS (SELECT DISTINCT * FROM admissions)
