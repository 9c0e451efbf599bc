SELECT e.patient_id, e.encounter_id, e.occurred_at, e.duration_minutes, r.name AS resident, p.name AS preceptor
FROM (SELECT DISTINCT * FROM encounter) e
JOIN person r ON r.person_id = e.resident_id JOIN person p ON p.person_id = e.preceptor_id
WHERE e.patient_id IN (SELECT patient_id FROM admission)
