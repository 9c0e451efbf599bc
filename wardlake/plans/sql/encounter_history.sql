-- Versions found by comparing each change with the row that was live before it.
WITH steps AS (
  SELECT encounter_id, -1 AS seq, NULL::TIMESTAMP AS changed_at, false AS deleted,
         {'a': occurred_at, 'b': duration_minutes, 'c': patient_id, 'd': resident_id, 'e': preceptor_id, 'f': unit_id} AS v
  FROM (SELECT DISTINCT * FROM encounter)
  UNION ALL
  SELECT encounter_id, seq, changed_at, deleted,
         {'a': occurred_at, 'b': duration_minutes, 'c': patient_id, 'd': resident_id, 'e': preceptor_id, 'f': unit_id}
  FROM (SELECT DISTINCT * FROM encounter_change)),
seen AS (
  SELECT *, (SELECT max(o.changed_at) FROM steps o WHERE o.encounter_id = s.encounter_id AND o.seq <= s.seq) AS since,
         CASE WHEN deleted THEN NULL ELSE v END AS now,
         lag(CASE WHEN deleted THEN NULL ELSE v END) OVER (PARTITION BY encounter_id ORDER BY seq) AS before FROM steps s),
kept AS (SELECT *, lead(since) OVER (PARTITION BY encounter_id ORDER BY seq) AS valid_to FROM seen WHERE now IS DISTINCT FROM before)
SELECT encounter_id, row_number() OVER (PARTITION BY encounter_id ORDER BY seq)::INT AS version, since AS valid_from, valid_to,
       now.a AS occurred_at, now.b AS duration_minutes, now.c AS patient_id, now.d AS resident_id, now.e AS preceptor_id, now.f AS unit_id
FROM kept WHERE now IS NOT NULL
