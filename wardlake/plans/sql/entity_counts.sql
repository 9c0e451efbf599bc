SELECT (SELECT count(DISTINCT patient_id) FROM patient) AS patients,
       (SELECT count(DISTINCT person_id) FROM professional WHERE residency_year IS NOT NULL) AS residents,
       (SELECT count(DISTINCT person_id) FROM professional WHERE degree IS NOT NULL) AS preceptors,
       (SELECT count(DISTINCT encounter_id) FROM encounter) AS encounters
