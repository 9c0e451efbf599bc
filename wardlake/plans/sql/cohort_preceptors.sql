WITH enc AS (
  SELECT DISTINCT e.encounter_id, e.preceptor_id, rp.name AS resident
  FROM encounter e JOIN person pp ON pp.person_id = e.patient_id AND pp.is_flamengo
  JOIN professional rr ON rr.person_id = e.resident_id AND rr.residency_year IS NOT NULL
  JOIN person rp ON rp.person_id = e.resident_id
), per AS (
  SELECT preceptor_id, count(DISTINCT encounter_id) AS encounters,
         array_to_string(list_sort(list_distinct(list(resident))), ', ') AS residents
  FROM enc GROUP BY preceptor_id
)
SELECT per.preceptor_id, pe.name AS preceptor, pr.degree, per.encounters, per.residents
FROM per JOIN professional pr ON pr.person_id = per.preceptor_id AND pr.degree IS NOT NULL
JOIN person pe ON pe.person_id = per.preceptor_id
