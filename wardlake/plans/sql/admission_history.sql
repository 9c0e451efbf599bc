SELECT a.admission_id, a.patient_id, pe.name AS patient, a.unit_id, u.name AS unit, a.admitted_at,
       a.discharged_at, a.discharged_at IS NULL AS is_open
FROM admission a JOIN person pe ON pe.person_id = a.patient_id JOIN care_unit u ON u.unit_id = a.unit_id
