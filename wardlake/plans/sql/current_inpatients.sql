WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY admitted_at DESC, admission_id DESC) AS rn
  FROM admission
)
SELECT l.patient_id, pe.name, pe.national_id, l.unit_id, u.name AS unit, l.admitted_at
FROM latest l JOIN person pe ON pe.person_id = l.patient_id JOIN care_unit u ON u.unit_id = l.unit_id
WHERE l.rn = 1 AND l.discharged_at IS NULL
