WITH ranked AS (
  SELECT *, CAST(row_number() OVER (ORDER BY occurred_at DESC, encounter_id DESC) AS INTEGER) AS position
  FROM (SELECT DISTINCT * FROM encounter)
)
SELECT e.position, e.occurred_at, e.duration_minutes, pa.name AS patient, r.name AS resident, p.name AS preceptor
FROM ranked e
JOIN person pa ON pa.person_id = e.patient_id JOIN person r ON r.person_id = e.resident_id
JOIN person p ON p.person_id = e.preceptor_id
WHERE e.position <= 10
