-- Table by table: rows that break a value check, then a reference to a written row, then a unique value.
WITH
p0 AS (SELECT DISTINCT *, coalesce(regexp_matches(name, '\S') AND regexp_full_match(national_id, '[0-9]{11}') AND birth_date <= DATE '2027-01-09', false) AS ok FROM person),
p AS (SELECT *, CASE WHEN NOT ok THEN 'value' WHEN person_id > (SELECT min(o.person_id) FROM p0 o WHERE o.ok AND o.national_id = p0.national_id) THEN 'duplicate' END AS rule FROM p0),
a0 AS (SELECT DISTINCT *, coalesce(regexp_matches(name, '\S'), false) AS ok FROM allergy),
a AS (SELECT *, CASE WHEN NOT ok THEN 'value' WHEN allergy_id > (SELECT min(o.allergy_id) FROM a0 o WHERE o.ok AND o.name = a0.name) THEN 'duplicate' END AS rule FROM a0),
u0 AS (SELECT DISTINCT *, coalesce(kind IN ('Enfermaria', 'UTI', 'Pronto-Socorro', 'Ambulatorio') AND beds >= 0, false) AS ok FROM care_unit),
u AS (SELECT *, CASE WHEN NOT ok THEN 'value' WHEN unit_id > (SELECT min(o.unit_id) FROM u0 o WHERE o.ok AND o.name = u0.name) THEN 'duplicate' END AS rule FROM u0),
m0 AS (SELECT DISTINCT *, coalesce(regexp_matches(name, '\S') AND expected_minutes > 0 AND coalesce(risk_level, 'ALTO') IN ('BAIXO', 'MEDIO', 'ALTO'), false) AS ok FROM med_procedure),
m AS (SELECT *, CASE WHEN NOT ok THEN 'value' WHEN procedure_id > (SELECT min(o.procedure_id) FROM m0 o WHERE o.ok AND o.code = m0.code) THEN 'duplicate' END AS rule FROM m0),
persons AS (SELECT person_id FROM p WHERE rule IS NULL),
units AS (SELECT unit_id FROM u WHERE rule IS NULL),
c AS (SELECT DISTINCT patient_id, CASE
        WHEN coalesce(blood_type, '') NOT IN ('A+', 'A-', 'B+', 'B-', 'AB+', 'AB-', 'O+', 'O-') THEN 'value'
        WHEN patient_id NOT IN (FROM persons) THEN 'parent' END AS rule FROM patient),
s0 AS (SELECT DISTINCT *, CASE WHEN NOT coalesce(regexp_matches(specialty, '\S') AND hired_on <= DATE '2027-01-09', false) THEN 'value'
        WHEN person_id NOT IN (FROM persons) THEN 'parent' END AS early FROM professional),
s AS (SELECT *, CASE WHEN early IS NOT NULL THEN early
        WHEN person_id > (SELECT min(o.person_id) FROM s0 o WHERE o.early IS NULL AND o.license_no = s0.license_no) THEN 'duplicate' END AS rule FROM s0),
patients AS (SELECT patient_id FROM c WHERE rule IS NULL),
residents AS (SELECT person_id FROM s WHERE rule IS NULL AND residency_year IN ('R1', 'R2', 'R3')),
preceptors AS (SELECT person_id FROM s WHERE rule IS NULL AND degree IN ('Especialista', 'Mestre', 'Doutor', 'Pos-Doutor', 'Livre-Docente')),
d0 AS (SELECT DISTINCT *, CASE
        WHEN NOT coalesce(weekday IN ('Segunda', 'Terca', 'Quarta', 'Quinta', 'Sexta', 'Sabado', 'Domingo') AND period IN ('Manha', 'Tarde', 'Noite'), false) THEN 'value'
        WHEN resident_id NOT IN (FROM residents) OR preceptor_id NOT IN (FROM preceptors) OR unit_id NOT IN (FROM units) THEN 'parent' END AS early FROM duty_shift),
d AS (SELECT *, CASE WHEN early IS NOT NULL THEN early
        WHEN shift_id > (SELECT min(o.shift_id) FROM d0 o WHERE o.early IS NULL AND o.resident_id = d0.resident_id AND o.weekday = d0.weekday AND o.period = d0.period)
        THEN 'duplicate' END AS rule FROM d0),
t AS (SELECT DISTINCT admission_id, CASE WHEN discharged_at < admitted_at THEN 'value'
        WHEN patient_id NOT IN (FROM patients) OR unit_id NOT IN (FROM units) THEN 'parent' END AS rule FROM admission),
e AS (SELECT DISTINCT encounter_id, CASE WHEN coalesce(duration_minutes, 0) <= 0 THEN 'value'
        WHEN patient_id NOT IN (FROM patients) OR resident_id NOT IN (FROM residents) OR preceptor_id NOT IN (FROM preceptors)
          OR unit_id NOT IN (FROM units) THEN 'parent' END AS rule FROM encounter),
encounters AS (SELECT encounter_id FROM e WHERE rule IS NULL),
l AS (SELECT DISTINCT encounter_id || '|' || procedure_id AS key, CASE WHEN coalesce(quantity, 0) <= 0 OR coalesce(actual_minutes, 0) <= 0 THEN 'value'
        WHEN encounter_id NOT IN (FROM encounters) OR procedure_id NOT IN (SELECT procedure_id FROM m WHERE rule IS NULL) THEN 'parent' END AS rule FROM performed)
SELECT * FROM (
  SELECT 'person' AS table_name, person_id::VARCHAR AS key, rule FROM p
  UNION ALL SELECT 'allergy', allergy_id::VARCHAR, rule FROM a
  UNION ALL SELECT 'care_unit', unit_id::VARCHAR, rule FROM u
  UNION ALL SELECT 'med_procedure', procedure_id::VARCHAR, rule FROM m
  UNION ALL SELECT 'patient', patient_id::VARCHAR, rule FROM c
  UNION ALL SELECT 'professional', person_id::VARCHAR, rule FROM s
  UNION ALL SELECT 'duty_shift', shift_id::VARCHAR, rule FROM d
  UNION ALL SELECT 'admission', admission_id::VARCHAR, rule FROM t
  UNION ALL SELECT 'encounter', encounter_id::VARCHAR, rule FROM e
  UNION ALL SELECT 'performed', key, rule FROM l)
WHERE rule IS NOT NULL
