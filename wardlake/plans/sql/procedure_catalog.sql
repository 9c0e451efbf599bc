SELECT procedure_id, code, name, expected_minutes, risk_level, CAST(avg_actual_minutes AS DOUBLE) AS avg_actual_minutes
FROM med_procedure
