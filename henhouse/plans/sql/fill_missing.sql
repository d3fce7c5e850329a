-- Registry with null or 'nan' text as the empty string.
SELECT
  CASE WHEN study_code IS NULL OR study_code = 'nan' THEN '' ELSE study_code END AS study_code,
  row_no,
  CASE WHEN parent IS NULL OR parent = 'nan' THEN '' ELSE parent END AS parent,
  CASE WHEN director IS NULL OR director = 'nan' THEN '' ELSE director END AS director,
  CASE WHEN technical_lead IS NULL OR technical_lead = 'nan' THEN '' ELSE technical_lead END AS technical_lead,
  CASE WHEN species IS NULL OR species = 'nan' THEN '' ELSE species END AS species,
  CASE WHEN trial_type IS NULL OR trial_type = 'nan' THEN '' ELSE trial_type END AS trial_type,
  CASE WHEN location IS NULL OR location = 'nan' THEN '' ELSE location END AS location,
  CASE WHEN description IS NULL OR description = 'nan' THEN '' ELSE description END AS description
FROM registry
