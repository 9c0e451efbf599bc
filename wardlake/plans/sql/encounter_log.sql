SELECT e.encounter_id, e.occurred_at, e.duration_minutes, pa.name AS patient, r.name AS resident, p.name AS preceptor
FROM (SELECT DISTINCT * FROM encounter) e
JOIN person pa ON pa.person_id = e.patient_id JOIN person r ON r.person_id = e.resident_id
JOIN person p ON p.person_id = e.preceptor_id
