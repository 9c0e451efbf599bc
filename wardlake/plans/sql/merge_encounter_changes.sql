-- The last change of an id (by seq) decides its final image or its removal.
WITH ch AS (SELECT DISTINCT * FROM encounter_change),
last AS (SELECT * FROM ch QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY seq DESC) = 1)
SELECT encounter_id, occurred_at, duration_minutes, patient_id, resident_id, preceptor_id, unit_id
FROM (SELECT DISTINCT * FROM encounter) WHERE encounter_id NOT IN (SELECT encounter_id FROM ch)
UNION ALL
SELECT encounter_id, occurred_at, duration_minutes, patient_id, resident_id, preceptor_id, unit_id
FROM last WHERE NOT deleted
