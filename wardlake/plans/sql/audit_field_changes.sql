-- Field-level rows of the audit trail: changed fields of updates, all fields of inserts and deletes.
WITH ch AS (SELECT DISTINCT * FROM encounter_change),
img AS (
  SELECT *, [CAST(encounter_id AS VARCHAR), strftime(occurred_at, '%Y-%m-%dT%H:%M:%S'), CAST(duration_minutes AS VARCHAR),
             CAST(patient_id AS VARCHAR), CAST(resident_id AS VARCHAR), CAST(preceptor_id AS VARCHAR),
             CAST(unit_id AS VARCHAR)] AS vals
  FROM ch
), start AS (
  SELECT DISTINCT encounter_id,
         [CAST(encounter_id AS VARCHAR), strftime(occurred_at, '%Y-%m-%dT%H:%M:%S'), CAST(duration_minutes AS VARCHAR),
          CAST(patient_id AS VARCHAR), CAST(resident_id AS VARCHAR), CAST(preceptor_id AS VARCHAR),
          CAST(unit_id AS VARCHAR)] AS initial
  FROM encounter
), seqd AS (
  SELECT img.*, lag(deleted) OVER w AS prev_deleted, lag(vals) OVER w AS prev_vals, row_number() OVER w = 1 AS is_first
  FROM img WINDOW w AS (PARTITION BY encounter_id ORDER BY seq)
), ops AS (
  SELECT s.*, st.initial, CASE WHEN s.is_first THEN st.initial IS NOT NULL ELSE NOT s.prev_deleted END AS live
  FROM seqd s LEFT JOIN start st USING (encounter_id)
), audit AS (
  SELECT seq AS audit_id, encounter_id, CASE WHEN deleted THEN 'DELETE' WHEN live THEN 'UPDATE' ELSE 'INSERT' END AS operation,
         CASE WHEN deleted OR live THEN (CASE WHEN is_first THEN initial ELSE prev_vals END) END AS old_vals,
         CASE WHEN NOT deleted THEN vals END AS new_vals
  FROM ops WHERE NOT (deleted AND NOT live)
), fields(i, field) AS (VALUES (1, 'encounter_id'), (2, 'occurred_at'), (3, 'duration_minutes'), (4, 'patient_id'),
                               (5, 'resident_id'), (6, 'preceptor_id'), (7, 'unit_id'))
SELECT a.audit_id, a.encounter_id, a.operation, f.field, a.old_vals[f.i] AS old_value, a.new_vals[f.i] AS new_value
FROM audit a, fields f
WHERE a.operation <> 'UPDATE' OR a.old_vals[f.i] IS DISTINCT FROM a.new_vals[f.i]
