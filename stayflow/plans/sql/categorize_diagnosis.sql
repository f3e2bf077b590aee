SELECT icd_code, icd_version,
CASE WHEN long_title IS NULL THEN 'other'
  WHEN (contains(lower(long_title), 'sepsis') OR contains(lower(long_title), 'pneumonia') OR contains(lower(long_title), 'cellulitis') OR contains(lower(long_title), 'urinary tract infection') OR contains(lower(long_title), 'infection')) THEN 'infection'
  WHEN (contains(lower(long_title), 'heart failure') OR contains(lower(long_title), 'atrial fibrillation') OR contains(lower(long_title), 'myocardial infarction') OR contains(lower(long_title), 'stroke') OR contains(lower(long_title), 'cardiac') OR contains(lower(long_title), 'hypertension') OR contains(lower(long_title), 'vascular') OR contains(lower(long_title), 'arrhythmia')) THEN 'cardiovascular'
  WHEN (contains(lower(long_title), 'respiratory failure') OR contains(lower(long_title), 'copd') OR contains(lower(long_title), 'asthma') OR contains(lower(long_title), 'pulmonary embolism') OR contains(lower(long_title), 'respiratory')) THEN 'respiratory'
  WHEN (contains(lower(long_title), 'gastrointestinal bleed') OR contains(lower(long_title), 'pancreatitis') OR contains(lower(long_title), 'liver failure') OR contains(lower(long_title), 'bowel obstruction') OR contains(lower(long_title), 'abdominal pain')) THEN 'gastrointestinal'
  WHEN (contains(lower(long_title), 'seizure') OR contains(lower(long_title), 'altered mental status') OR contains(lower(long_title), 'neurological') OR contains(lower(long_title), 'brain')) THEN 'neurological'
  WHEN (contains(lower(long_title), 'renal failure') OR contains(lower(long_title), 'kidney')) THEN 'renal'
  WHEN (contains(lower(long_title), 'trauma') OR contains(lower(long_title), 'fall') OR contains(lower(long_title), 'fracture') OR contains(lower(long_title), 'injury')) THEN 'trauma/injury'
  WHEN (contains(lower(long_title), 'cancer') OR contains(lower(long_title), 'leukemia') OR contains(lower(long_title), 'lymphoma') OR contains(lower(long_title), 'tumor')) THEN 'cancer'
  WHEN (contains(lower(long_title), 'diabetes') OR contains(lower(long_title), 'electrolyte imbalance') OR contains(lower(long_title), 'endocrine')) THEN 'metabolic/endocrine'
  ELSE 'other' END AS serving_category,
CASE WHEN long_title IS NULL THEN 'Other'
  WHEN (contains(lower(long_title), 'sepsis') OR contains(lower(long_title), 'septicemia') OR contains(lower(long_title), 'bacteremia') OR contains(lower(long_title), 'infection') OR contains(lower(long_title), 'pneumonia')) THEN 'Infection'
  WHEN (contains(lower(long_title), 'fracture') OR contains(lower(long_title), 'dislocation') OR contains(lower(long_title), 'injury') OR contains(lower(long_title), 'trauma')) THEN 'Injury'
  WHEN (contains(lower(long_title), 'cancer') OR contains(lower(long_title), 'carcinoma') OR contains(lower(long_title), 'leukemia') OR contains(lower(long_title), 'lymphoma') OR contains(lower(long_title), 'metastasis')) THEN 'Cancer'
  WHEN (contains(lower(long_title), 'heart failure') OR contains(lower(long_title), 'cardiac') OR contains(lower(long_title), 'atrial') OR contains(lower(long_title), 'myocardial infarction') OR contains(lower(long_title), 'coronary')) THEN 'Cardiovascular'
  WHEN (contains(lower(long_title), 'respiratory') OR contains(lower(long_title), 'copd') OR contains(lower(long_title), 'asthma') OR contains(lower(long_title), 'pulmonary')) THEN 'Respiratory'
  WHEN (contains(lower(long_title), 'renal') OR contains(lower(long_title), 'kidney')) THEN 'Renal'
  WHEN (contains(lower(long_title), 'stroke') OR contains(lower(long_title), 'cerebral') OR contains(lower(long_title), 'hemorrhage')) THEN 'Neurological'
  ELSE 'Other' END AS readmission_category
FROM d_icd_diagnoses
