SELECT 'person' AS table_name, 'pk' AS rule, CAST(person_id AS VARCHAR) AS key, count(*) AS rows FROM person WHERE person_id IS NOT NULL GROUP BY person_id HAVING count(*) > 1
UNION ALL SELECT 'person', 'national_id', national_id, count(*) FROM person WHERE national_id IS NOT NULL GROUP BY national_id HAVING count(*) > 1
UNION ALL SELECT 'patient', 'pk', CAST(patient_id AS VARCHAR), count(*) FROM patient WHERE patient_id IS NOT NULL GROUP BY patient_id HAVING count(*) > 1
UNION ALL SELECT 'professional', 'pk', CAST(person_id AS VARCHAR), count(*) FROM professional WHERE person_id IS NOT NULL GROUP BY person_id HAVING count(*) > 1
UNION ALL SELECT 'professional', 'license_no', license_no, count(*) FROM professional WHERE license_no IS NOT NULL GROUP BY license_no HAVING count(*) > 1
UNION ALL SELECT 'allergy', 'pk', CAST(allergy_id AS VARCHAR), count(*) FROM allergy WHERE allergy_id IS NOT NULL GROUP BY allergy_id HAVING count(*) > 1
UNION ALL SELECT 'allergy', 'name', name, count(*) FROM allergy WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1
UNION ALL SELECT 'care_unit', 'pk', CAST(unit_id AS VARCHAR), count(*) FROM care_unit WHERE unit_id IS NOT NULL GROUP BY unit_id HAVING count(*) > 1
UNION ALL SELECT 'care_unit', 'name', name, count(*) FROM care_unit WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1
UNION ALL SELECT 'med_procedure', 'pk', CAST(procedure_id AS VARCHAR), count(*) FROM med_procedure WHERE procedure_id IS NOT NULL GROUP BY procedure_id HAVING count(*) > 1
UNION ALL SELECT 'med_procedure', 'code', code, count(*) FROM med_procedure WHERE code IS NOT NULL GROUP BY code HAVING count(*) > 1
UNION ALL SELECT 'encounter', 'pk', CAST(encounter_id AS VARCHAR), count(*) FROM encounter WHERE encounter_id IS NOT NULL GROUP BY encounter_id HAVING count(*) > 1
UNION ALL SELECT 'performed', 'pk', CAST(encounter_id AS VARCHAR) || '|' || CAST(procedure_id AS VARCHAR), count(*) FROM performed WHERE encounter_id IS NOT NULL AND procedure_id IS NOT NULL GROUP BY encounter_id, procedure_id HAVING count(*) > 1
UNION ALL SELECT 'duty_shift', 'pk', CAST(shift_id AS VARCHAR), count(*) FROM duty_shift WHERE shift_id IS NOT NULL GROUP BY shift_id HAVING count(*) > 1
UNION ALL SELECT 'duty_shift', 'slot', CAST(unit_id AS VARCHAR) || '|' || weekday || '|' || period || '|' || CAST(resident_id AS VARCHAR), count(*) FROM duty_shift WHERE unit_id IS NOT NULL AND weekday IS NOT NULL AND period IS NOT NULL AND resident_id IS NOT NULL GROUP BY unit_id, weekday, period, resident_id HAVING count(*) > 1
UNION ALL SELECT 'admission', 'pk', CAST(admission_id AS VARCHAR), count(*) FROM admission WHERE admission_id IS NOT NULL GROUP BY admission_id HAVING count(*) > 1
