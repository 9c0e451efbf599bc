WITH ch AS (SELECT DISTINCT * FROM encounter_change),
start AS (SELECT DISTINCT encounter_id FROM encounter),
seqd AS (
  SELECT ch.*, lag(deleted) OVER w AS prev_deleted, row_number() OVER w = 1 AS is_first
  FROM ch WINDOW w AS (PARTITION BY encounter_id ORDER BY seq)
), ops AS (
  SELECT s.*, CASE WHEN s.is_first THEN st.encounter_id IS NOT NULL ELSE NOT s.prev_deleted END AS live
  FROM seqd s LEFT JOIN start st USING (encounter_id)
), audit AS (
  SELECT seq AS audit_id, encounter_id, CASE WHEN deleted THEN 'DELETE' WHEN live THEN 'UPDATE' ELSE 'INSERT' END AS operation,
         actor, changed_at
  FROM ops WHERE NOT (deleted AND NOT live)
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY changed_at DESC, audit_id DESC) AS INTEGER) AS position, *
  FROM audit) WHERE position <= 200
