WITH per AS (
  SELECT resident_id, count(*) AS encounters, CAST(sum(duration_minutes) AS HUGEINT) AS s, count(duration_minutes) AS n
  FROM (SELECT DISTINCT * FROM encounter) GROUP BY resident_id
)
SELECT per.resident_id, pe.name AS resident, per.encounters,
       CASE WHEN n = 0 THEN NULL ELSE sign(s) * ((abs(s) * 20 + n) // (2 * n)) / 10.0 END AS avg_minutes
FROM per JOIN professional pr ON pr.person_id = per.resident_id AND pr.residency_year IS NOT NULL
JOIN person pe ON pe.person_id = per.resident_id
