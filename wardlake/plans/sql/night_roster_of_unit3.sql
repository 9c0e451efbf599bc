-- Night shifts of unit 3 with unit and staff names.
SELECT s.shift_id, s.unit_id, u.name AS unit, s.weekday, s.period, s.resident_id, r.name AS resident,
       s.preceptor_id, p.name AS preceptor
FROM duty_shift s JOIN care_unit u USING (unit_id)
JOIN person r ON r.person_id = s.resident_id JOIN person p ON p.person_id = s.preceptor_id
WHERE s.unit_id = 3 AND s.period = 'Noite'
