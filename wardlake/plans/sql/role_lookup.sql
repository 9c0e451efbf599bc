-- Id and name of every patient, resident and preceptor with a person row.
SELECT r.role, r.id, pe.name FROM (
  SELECT 'patient' AS role, patient_id AS id FROM patient
  UNION ALL SELECT 'resident', person_id FROM professional WHERE residency_year IS NOT NULL
  UNION ALL SELECT 'preceptor', person_id FROM professional WHERE degree IS NOT NULL
) r JOIN person pe ON pe.person_id = r.id
