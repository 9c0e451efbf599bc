WITH per AS (
  SELECT preceptor_id, count(DISTINCT encounter_id) AS encounters FROM encounter
  WHERE occurred_at >= TIMESTAMP '2026-07-01' AND occurred_at < TIMESTAMP '2026-08-01' GROUP BY preceptor_id
)
SELECT per.preceptor_id, pe.name AS preceptor, per.encounters
FROM per JOIN professional pr ON pr.person_id = per.preceptor_id AND pr.degree IS NOT NULL
JOIN person pe ON pe.person_id = per.preceptor_id
WHERE per.encounters > 5
