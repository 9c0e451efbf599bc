-- Mean minutes (exact, 2 decimals) from an encounter to its first recorded procedure start.
WITH first_start AS (
  SELECT encounter_id, min(started_at) AS s FROM performed WHERE started_at IS NOT NULL GROUP BY encounter_id
), waits AS (
  SELECT e.unit_id, CAST(date_diff('microsecond', e.occurred_at, f.s) AS HUGEINT) AS us
  FROM (SELECT DISTINCT encounter_id, occurred_at, unit_id FROM encounter) e JOIN first_start f USING (encounter_id)
  WHERE e.unit_id IS NOT NULL
), per AS (SELECT unit_id, count(*) AS n, CAST(sum(us) AS HUGEINT) AS s FROM waits GROUP BY unit_id)
SELECT u.unit_id, u.name AS unit, coalesce(per.n, 0) AS encounters,
       CASE WHEN per.n IS NULL THEN NULL
            ELSE sign(per.s) * ((abs(per.s) * 200 + per.n * 60000000) // (2 * per.n * 60000000)) / 100.0 END
         AS avg_wait_minutes
FROM care_unit u LEFT JOIN per USING (unit_id)
