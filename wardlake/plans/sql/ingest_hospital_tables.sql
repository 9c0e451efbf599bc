SELECT 'person' AS table_name, (SELECT count(*) FROM person) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM person)) AS rows_written, (SELECT max(person_id) FROM person) AS max_id
UNION ALL SELECT 'patient', (SELECT count(*) FROM patient), (SELECT count(*) FROM (SELECT DISTINCT * FROM patient)), (SELECT max(patient_id) FROM patient)
UNION ALL SELECT 'professional', (SELECT count(*) FROM professional), (SELECT count(*) FROM (SELECT DISTINCT * FROM professional)), (SELECT max(person_id) FROM professional)
UNION ALL SELECT 'allergy', (SELECT count(*) FROM allergy), (SELECT count(*) FROM (SELECT DISTINCT * FROM allergy)), (SELECT max(allergy_id) FROM allergy)
UNION ALL SELECT 'care_unit', (SELECT count(*) FROM care_unit), (SELECT count(*) FROM (SELECT DISTINCT * FROM care_unit)), (SELECT max(unit_id) FROM care_unit)
UNION ALL SELECT 'med_procedure', (SELECT count(*) FROM med_procedure), (SELECT count(*) FROM (SELECT DISTINCT * FROM med_procedure)), (SELECT max(procedure_id) FROM med_procedure)
UNION ALL SELECT 'encounter', (SELECT count(*) FROM encounter), (SELECT count(*) FROM (SELECT DISTINCT * FROM encounter)), (SELECT max(encounter_id) FROM encounter)
UNION ALL SELECT 'performed', (SELECT count(*) FROM performed), (SELECT count(*) FROM (SELECT DISTINCT * FROM performed)), (SELECT max(encounter_id) FROM performed)
UNION ALL SELECT 'duty_shift', (SELECT count(*) FROM duty_shift), (SELECT count(*) FROM (SELECT DISTINCT shift_id, unit_id, weekday, period, resident_id, preceptor_id, coalesce(version, 1) FROM duty_shift)), (SELECT max(shift_id) FROM duty_shift)
UNION ALL SELECT 'admission', (SELECT count(*) FROM admission), (SELECT count(*) FROM (SELECT DISTINCT * FROM admission)), (SELECT max(admission_id) FROM admission)
UNION ALL SELECT 'encounter_change', (SELECT count(*) FROM encounter_change), (SELECT count(*) FROM (SELECT DISTINCT * FROM encounter_change)), (SELECT max(seq) FROM encounter_change)
UNION ALL SELECT 'api_request', (SELECT count(*) FROM api_request), (SELECT count(*) FROM (SELECT DISTINCT * FROM api_request)), (SELECT max(seq) FROM api_request)
