-- Patients with a person row and their sorted, de-duplicated allergy names.
WITH names AS (
  SELECT p.patient_id, list_sort(list_distinct(list(a.name))) AS allergies
  FROM (SELECT patient_id, unnest(allergy_ids) AS allergy_id FROM patient) p
  JOIN allergy a USING (allergy_id) GROUP BY p.patient_id
)
SELECT pa.patient_id, pe.name, pe.national_id, pe.address, pa.insurance_no, pa.blood_type,
       coalesce(n.allergies, CAST([] AS VARCHAR[])) AS allergies
FROM patient pa JOIN person pe ON pe.person_id = pa.patient_id
LEFT JOIN names n ON n.patient_id = pa.patient_id
