WITH m AS (
  SELECT procedure_id, CAST(sum(actual_minutes) AS HUGEINT) AS s, count(actual_minutes) AS n
  FROM (SELECT DISTINCT * FROM performed) GROUP BY procedure_id
), a AS (
  SELECT p.*, CAST(CASE WHEN m.n > 0 THEN CAST(sign(m.s) * ((abs(m.s) * 200 + m.n) // (2 * m.n)) AS DECIMAL(18,0)) / 100
                        ELSE p.avg_actual_minutes END AS DECIMAL(10,2)) AS mean
  FROM med_procedure p LEFT JOIN m USING (procedure_id)
)
SELECT procedure_id, code, name, risk_level, expected_minutes, mean AS avg_actual_minutes,
       CAST(mean - expected_minutes AS DECIMAL(11,2)) AS delta, mean - expected_minutes > 0 AS overrun
FROM a
