WITH res AS (SELECT person_id FROM professional WHERE residency_year IS NOT NULL),
pre AS (SELECT person_id FROM professional WHERE degree IS NOT NULL)
SELECT DISTINCT * FROM (
  SELECT 'patient' AS table_name, 'person' AS rule, CAST(patient_id AS VARCHAR) AS key, patient_id AS missing_id FROM patient WHERE patient_id NOT IN (SELECT person_id FROM person WHERE person_id IS NOT NULL)
  UNION ALL SELECT 'patient', 'allergy', CAST(patient_id AS VARCHAR), a FROM (SELECT patient_id, unnest(allergy_ids) AS a FROM patient) WHERE a IS NOT NULL AND a NOT IN (SELECT allergy_id FROM allergy WHERE allergy_id IS NOT NULL)
  UNION ALL SELECT 'professional', 'person', CAST(person_id AS VARCHAR), person_id FROM professional WHERE person_id NOT IN (SELECT person_id FROM person WHERE person_id IS NOT NULL)
  UNION ALL SELECT 'encounter', 'patient', CAST(encounter_id AS VARCHAR), patient_id FROM encounter WHERE patient_id NOT IN (SELECT patient_id FROM patient WHERE patient_id IS NOT NULL)
  UNION ALL SELECT 'encounter', 'resident', CAST(encounter_id AS VARCHAR), resident_id FROM encounter WHERE resident_id NOT IN (SELECT person_id FROM res WHERE person_id IS NOT NULL)
  UNION ALL SELECT 'encounter', 'preceptor', CAST(encounter_id AS VARCHAR), preceptor_id FROM encounter WHERE preceptor_id NOT IN (SELECT person_id FROM pre WHERE person_id IS NOT NULL)
  UNION ALL SELECT 'encounter', 'unit', CAST(encounter_id AS VARCHAR), unit_id FROM encounter WHERE unit_id NOT IN (SELECT unit_id FROM care_unit WHERE unit_id IS NOT NULL)
  UNION ALL SELECT 'duty_shift', 'resident', CAST(shift_id AS VARCHAR), resident_id FROM duty_shift WHERE resident_id NOT IN (SELECT person_id FROM res WHERE person_id IS NOT NULL)
  UNION ALL SELECT 'duty_shift', 'preceptor', CAST(shift_id AS VARCHAR), preceptor_id FROM duty_shift WHERE preceptor_id NOT IN (SELECT person_id FROM pre WHERE person_id IS NOT NULL)
  UNION ALL SELECT 'duty_shift', 'unit', CAST(shift_id AS VARCHAR), unit_id FROM duty_shift WHERE unit_id NOT IN (SELECT unit_id FROM care_unit WHERE unit_id IS NOT NULL)
  UNION ALL SELECT 'performed', 'encounter', CAST(encounter_id AS VARCHAR) || '|' || CAST(procedure_id AS VARCHAR), encounter_id FROM performed WHERE encounter_id NOT IN (SELECT encounter_id FROM encounter WHERE encounter_id IS NOT NULL)
  UNION ALL SELECT 'performed', 'procedure', CAST(encounter_id AS VARCHAR) || '|' || CAST(procedure_id AS VARCHAR), procedure_id FROM performed WHERE procedure_id NOT IN (SELECT procedure_id FROM med_procedure WHERE procedure_id IS NOT NULL)
  UNION ALL SELECT 'admission', 'patient', CAST(admission_id AS VARCHAR), patient_id FROM admission WHERE patient_id NOT IN (SELECT patient_id FROM patient WHERE patient_id IS NOT NULL)
  UNION ALL SELECT 'admission', 'unit', CAST(admission_id AS VARCHAR), unit_id FROM admission WHERE unit_id NOT IN (SELECT unit_id FROM care_unit WHERE unit_id IS NOT NULL)
)
