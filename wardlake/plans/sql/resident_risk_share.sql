WITH lines AS (
  SELECT e.resident_id, l.procedure_id, m.risk_level
  FROM (SELECT DISTINCT encounter_id, procedure_id FROM performed) l
  JOIN (SELECT DISTINCT encounter_id, resident_id FROM encounter) e USING (encounter_id)
  LEFT JOIN med_procedure m USING (procedure_id)
), per AS (
  SELECT resident_id, count(*) AS p, count(*) FILTER (WHERE risk_level = 'ALTO') AS h FROM lines GROUP BY resident_id
)
SELECT pr.person_id AS resident_id, pe.name AS resident, pr.residency_year, coalesce(per.p, 0) AS procedures,
       coalesce(per.h, 0) AS high_risk,
       CASE WHEN coalesce(per.p, 0) = 0 THEN NULL ELSE ((per.h * 20000 + per.p) // (2 * per.p)) / 100.0 END AS high_risk_pct
FROM professional pr JOIN person pe USING (person_id) LEFT JOIN per ON per.resident_id = pr.person_id
WHERE pr.residency_year IS NOT NULL
