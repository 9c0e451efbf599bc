-- Stays of a patient are joined into episodes through the earliest stay that each one reaches.
WITH RECURSIVE stays AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY admitted_at DESC, admission_id DESC) = 1 AS latest FROM admission)
  WHERE (discharged_at >= admitted_at) OR (discharged_at IS NULL AND latest)),
ends AS (SELECT *, coalesce(discharged_at, TIMESTAMP '9999-01-01') AS gone FROM stays),
reach AS (
  SELECT admission_id, admission_id AS other FROM ends
  UNION
  SELECT r.admission_id, b.admission_id FROM reach r JOIN ends a ON a.admission_id = r.other
  JOIN ends b ON b.patient_id = a.patient_id AND b.admitted_at <= a.gone AND a.admitted_at <= b.gone),
episode AS (SELECT admission_id, min(other) AS episode FROM reach GROUP BY admission_id),
summed AS (
  SELECT patient_id, episode, min(admitted_at) AS entered, max(gone) AS gone, arg_max(unit_id, (gone, admission_id)) AS unit_id
  FROM ends JOIN episode USING (admission_id) GROUP BY patient_id, episode),
followed AS (SELECT *, lead(entered) OVER (PARTITION BY patient_id ORDER BY entered) AS returned FROM summed)
SELECT date_trunc('month', gone)::DATE AS month, unit_id, count(*) AS discharges,
       count(*) FILTER (returned <= gone + INTERVAL 720 HOUR) AS readmitted,
       100.0::DOUBLE * count(*) FILTER (returned <= gone + INTERVAL 720 HOUR) / count(*) AS readmitted_pct
FROM followed WHERE gone < TIMESTAMP '9999-01-01' GROUP BY ALL
