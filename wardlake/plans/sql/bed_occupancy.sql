-- Every stay laid over the days whose closing midnight it spans.
WITH stays AS (
  SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY admitted_at DESC, admission_id DESC) = 1 AS latest FROM admission),
midnights AS (
  SELECT d::DATE AS day, d + INTERVAL 1 DAY AS midnight
  FROM range((SELECT min(admitted_at)::DATE::TIMESTAMP FROM admission), TIMESTAMP '2027-01-09', INTERVAL 1 DAY) r(d))
SELECT m.day, u.unit_id, u.name AS unit, count(DISTINCT s.patient_id) AS patients, u.beds,
       CASE WHEN u.beds > 0 THEN 100.0::DOUBLE * count(DISTINCT s.patient_id) / u.beds END AS occupancy_pct
FROM midnights m
JOIN stays s ON s.admitted_at < m.midnight AND (s.discharged_at > m.midnight OR (s.discharged_at IS NULL AND s.latest))
JOIN care_unit u ON u.unit_id = s.unit_id
GROUP BY m.day, u.unit_id, u.name, u.beds
