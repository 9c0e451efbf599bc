-- Stored mean recomputed (exact, half away from zero) for procedures with lines.
WITH m AS (
  SELECT procedure_id, CAST(sum(actual_minutes) AS HUGEINT) AS s, count(actual_minutes) AS n
  FROM (SELECT DISTINCT * FROM performed) GROUP BY procedure_id
)
SELECT p.procedure_id, p.code, p.name, p.expected_minutes, p.risk_level,
       CAST(CASE WHEN m.n > 0 THEN CAST(sign(m.s) * ((abs(m.s) * 200 + m.n) // (2 * m.n)) AS DECIMAL(18,0)) / 100
                 ELSE p.avg_actual_minutes END AS DECIMAL(10,2)) AS avg_actual_minutes
FROM med_procedure p LEFT JOIN m USING (procedure_id)
