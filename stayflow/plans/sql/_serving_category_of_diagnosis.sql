CASE WHEN primary_diagnosis IS NULL THEN 'other'
  WHEN (contains(lower(primary_diagnosis), 'sepsis') OR contains(lower(primary_diagnosis), 'pneumonia') OR contains(lower(primary_diagnosis), 'cellulitis') OR contains(lower(primary_diagnosis), 'urinary tract infection') OR contains(lower(primary_diagnosis), 'infection')) THEN 'infection'
  WHEN (contains(lower(primary_diagnosis), 'heart failure') OR contains(lower(primary_diagnosis), 'atrial fibrillation') OR contains(lower(primary_diagnosis), 'myocardial infarction') OR contains(lower(primary_diagnosis), 'stroke') OR contains(lower(primary_diagnosis), 'cardiac') OR contains(lower(primary_diagnosis), 'hypertension') OR contains(lower(primary_diagnosis), 'vascular') OR contains(lower(primary_diagnosis), 'arrhythmia')) THEN 'cardiovascular'
  WHEN (contains(lower(primary_diagnosis), 'respiratory failure') OR contains(lower(primary_diagnosis), 'copd') OR contains(lower(primary_diagnosis), 'asthma') OR contains(lower(primary_diagnosis), 'pulmonary embolism') OR contains(lower(primary_diagnosis), 'respiratory')) THEN 'respiratory'
  WHEN (contains(lower(primary_diagnosis), 'gastrointestinal bleed') OR contains(lower(primary_diagnosis), 'pancreatitis') OR contains(lower(primary_diagnosis), 'liver failure') OR contains(lower(primary_diagnosis), 'bowel obstruction') OR contains(lower(primary_diagnosis), 'abdominal pain')) THEN 'gastrointestinal'
  WHEN (contains(lower(primary_diagnosis), 'seizure') OR contains(lower(primary_diagnosis), 'altered mental status') OR contains(lower(primary_diagnosis), 'neurological') OR contains(lower(primary_diagnosis), 'brain')) THEN 'neurological'
  WHEN (contains(lower(primary_diagnosis), 'renal failure') OR contains(lower(primary_diagnosis), 'kidney')) THEN 'renal'
  WHEN (contains(lower(primary_diagnosis), 'trauma') OR contains(lower(primary_diagnosis), 'fall') OR contains(lower(primary_diagnosis), 'fracture') OR contains(lower(primary_diagnosis), 'injury')) THEN 'trauma/injury'
  WHEN (contains(lower(primary_diagnosis), 'cancer') OR contains(lower(primary_diagnosis), 'leukemia') OR contains(lower(primary_diagnosis), 'lymphoma') OR contains(lower(primary_diagnosis), 'tumor')) THEN 'cancer'
  WHEN (contains(lower(primary_diagnosis), 'diabetes') OR contains(lower(primary_diagnosis), 'electrolyte imbalance') OR contains(lower(primary_diagnosis), 'endocrine')) THEN 'metabolic/endocrine'
  ELSE 'other' END
