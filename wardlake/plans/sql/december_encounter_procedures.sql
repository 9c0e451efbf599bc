SELECT l.encounter_id, l.procedure_id, m.code, m.name AS procedure, m.risk_level, l.quantity, l.actual_minutes,
       l.note, l.billed
FROM (SELECT DISTINCT * FROM performed) l JOIN med_procedure m USING (procedure_id)
WHERE l.encounter_id IN (SELECT encounter_id FROM encounter
                         WHERE occurred_at >= TIMESTAMP '2026-12-01' AND occurred_at < TIMESTAMP '2027-01-01')
