WITH res AS (
  SELECT pr.person_id AS resident_id, pe.name AS resident FROM professional pr JOIN person pe USING (person_id)
  WHERE pr.residency_year IS NOT NULL
), per AS (SELECT resident_id, count(DISTINCT encounter_id) AS n FROM encounter GROUP BY resident_id)
SELECT CAST(row_number() OVER (ORDER BY coalesce(per.n, 0) DESC, res.resident_id) AS INTEGER) AS position,
       res.resident_id, res.resident, coalesce(per.n, 0) AS encounters
FROM res LEFT JOIN per USING (resident_id)
