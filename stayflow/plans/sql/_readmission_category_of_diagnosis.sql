CASE WHEN primary_diagnosis IS NULL THEN 'Other'
  WHEN (contains(lower(primary_diagnosis), 'sepsis') OR contains(lower(primary_diagnosis), 'septicemia') OR contains(lower(primary_diagnosis), 'bacteremia') OR contains(lower(primary_diagnosis), 'infection') OR contains(lower(primary_diagnosis), 'pneumonia')) THEN 'Infection'
  WHEN (contains(lower(primary_diagnosis), 'fracture') OR contains(lower(primary_diagnosis), 'dislocation') OR contains(lower(primary_diagnosis), 'injury') OR contains(lower(primary_diagnosis), 'trauma')) THEN 'Injury'
  WHEN (contains(lower(primary_diagnosis), 'cancer') OR contains(lower(primary_diagnosis), 'carcinoma') OR contains(lower(primary_diagnosis), 'leukemia') OR contains(lower(primary_diagnosis), 'lymphoma') OR contains(lower(primary_diagnosis), 'metastasis')) THEN 'Cancer'
  WHEN (contains(lower(primary_diagnosis), 'heart failure') OR contains(lower(primary_diagnosis), 'cardiac') OR contains(lower(primary_diagnosis), 'atrial') OR contains(lower(primary_diagnosis), 'myocardial infarction') OR contains(lower(primary_diagnosis), 'coronary')) THEN 'Cardiovascular'
  WHEN (contains(lower(primary_diagnosis), 'respiratory') OR contains(lower(primary_diagnosis), 'copd') OR contains(lower(primary_diagnosis), 'asthma') OR contains(lower(primary_diagnosis), 'pulmonary')) THEN 'Respiratory'
  WHEN (contains(lower(primary_diagnosis), 'renal') OR contains(lower(primary_diagnosis), 'kidney')) THEN 'Renal'
  WHEN (contains(lower(primary_diagnosis), 'stroke') OR contains(lower(primary_diagnosis), 'cerebral') OR contains(lower(primary_diagnosis), 'hemorrhage')) THEN 'Neurological'
  ELSE 'Other' END
