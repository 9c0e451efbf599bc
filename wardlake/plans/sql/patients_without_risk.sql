SELECT pa.patient_id, pe.name, pe.national_id, pa.insurance_no, pa.blood_type
FROM patient pa JOIN person pe ON pe.person_id = pa.patient_id
WHERE NOT EXISTS (
  SELECT 1 FROM encounter e JOIN performed l ON l.encounter_id = e.encounter_id
  JOIN med_procedure m ON m.procedure_id = l.procedure_id
  WHERE e.patient_id = pa.patient_id AND m.risk_level = 'ALTO')
