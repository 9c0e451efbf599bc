-- One row per professional and role.
SELECT pr.person_id, 'resident' AS role, pe.name, pe.national_id, pe.phone, pr.license_no, pr.hired_on,
       pr.specialty, pr.residency_year, NULL AS degree
FROM professional pr JOIN person pe USING (person_id) WHERE pr.residency_year IS NOT NULL
UNION ALL
SELECT pr.person_id, 'preceptor', pe.name, pe.national_id, pe.phone, pr.license_no, pr.hired_on,
       pr.specialty, NULL, pr.degree
FROM professional pr JOIN person pe USING (person_id) WHERE pr.degree IS NOT NULL
