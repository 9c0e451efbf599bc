-- One audit row per effective change; liveness follows the previous change of the id.
WITH ch AS (SELECT DISTINCT * FROM encounter_change),
img AS (
  SELECT *, json_object('encounter_id', encounter_id,
                        'occurred_at', strftime(occurred_at, '%Y-%m-%dT%H:%M:%S'),
                        'duration_minutes', duration_minutes, 'patient_id', patient_id,
                        'resident_id', resident_id, 'preceptor_id', preceptor_id, 'unit_id', unit_id) AS image
  FROM ch
), start AS (
  SELECT DISTINCT encounter_id, json_object('encounter_id', encounter_id,
                        'occurred_at', strftime(occurred_at, '%Y-%m-%dT%H:%M:%S'),
                        'duration_minutes', duration_minutes, 'patient_id', patient_id,
                        'resident_id', resident_id, 'preceptor_id', preceptor_id, 'unit_id', unit_id) AS initial
  FROM encounter
), seqd AS (
  SELECT img.*, lag(deleted) OVER w AS prev_deleted, lag(image) OVER w AS prev_image,
         row_number() OVER w = 1 AS is_first
  FROM img WINDOW w AS (PARTITION BY encounter_id ORDER BY seq)
), ops AS (
  SELECT s.*, st.initial,
         CASE WHEN s.is_first THEN st.initial IS NOT NULL ELSE NOT s.prev_deleted END AS live
  FROM seqd s LEFT JOIN start st USING (encounter_id)
)
SELECT seq AS audit_id, encounter_id,
       CASE WHEN deleted THEN 'DELETE' WHEN live THEN 'UPDATE' ELSE 'INSERT' END AS operation,
       actor, changed_at,
       CASE WHEN deleted OR live THEN (CASE WHEN is_first THEN initial ELSE prev_image END) END AS old_image,
       CASE WHEN NOT deleted THEN image END AS new_image
FROM ops WHERE NOT (deleted AND NOT live)
