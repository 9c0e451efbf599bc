WITH res AS (
  SELECT pr.person_id AS resident_id, pe.name AS resident, pr.residency_year
  FROM professional pr JOIN person pe USING (person_id) WHERE pr.residency_year IS NOT NULL
), pre AS (
  SELECT pr.person_id AS preceptor_id, pe.name AS preceptor, pr.degree
  FROM professional pr JOIN person pe USING (person_id) WHERE pr.degree IS NOT NULL
)
SELECT res.resident_id, res.resident, res.residency_year, 'no_doctorate' AS reason, s.shift_id, u.name AS unit,
       s.weekday, s.period, pre.preceptor_id, pre.preceptor, pre.degree
FROM duty_shift s JOIN res USING (resident_id) JOIN pre USING (preceptor_id) JOIN care_unit u USING (unit_id)
WHERE pre.degree NOT IN ('Doutor', 'Pos-Doutor', 'Livre-Docente')
UNION ALL
SELECT resident_id, resident, residency_year, 'no_shift', NULL, NULL, NULL, NULL, NULL, NULL, NULL
FROM res WHERE resident_id NOT IN (SELECT resident_id FROM duty_shift WHERE resident_id IS NOT NULL)
