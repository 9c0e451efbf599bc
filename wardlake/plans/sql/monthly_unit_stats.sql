-- Monthly unit report: count, exact mean (half away from zero, 2 decimals), min, max, top 3 procedures.
WITH e AS (
  SELECT DISTINCT encounter_id, CAST(date_trunc('month', occurred_at) AS DATE) AS month,
         unit_id, duration_minutes
  FROM encounter
), lines AS (SELECT DISTINCT encounter_id, procedure_id FROM performed),
counts AS (
  SELECT e.month, e.unit_id, l.procedure_id, count(*) AS times
  FROM lines l JOIN e USING (encounter_id) GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY month, unit_id ORDER BY times DESC, procedure_id) AS position
  FROM counts
), top AS (
  SELECT r.month, r.unit_id,
         string_agg(p.name || ' (' || CAST(r.times AS VARCHAR) || 'x)', ', ' ORDER BY r.position) AS top_procedures
  FROM ranked r JOIN med_procedure p USING (procedure_id) WHERE r.position <= 3 GROUP BY ALL
), stats AS (
  SELECT month, unit_id, count(*) AS encounters, CAST(sum(duration_minutes) AS HUGEINT) AS s,
         count(duration_minutes) AS n, min(duration_minutes) AS min_minutes, max(duration_minutes) AS max_minutes
  FROM e GROUP BY ALL
)
SELECT s.month, strftime(s.month, '%m/%Y') AS month_label, s.unit_id,
       CASE WHEN u.unit_id IS NULL THEN '(sem unidade informada)' ELSE u.name END AS unit,
       s.encounters,
       CASE WHEN s.n = 0 THEN NULL ELSE sign(s.s) * ((abs(s.s) * 200 + s.n) // (2 * s.n)) / 100.0 END AS avg_minutes,
       s.min_minutes, s.max_minutes, t.top_procedures
FROM stats s
LEFT JOIN top t ON s.month = t.month AND s.unit_id IS NOT DISTINCT FROM t.unit_id
LEFT JOIN care_unit u ON u.unit_id = s.unit_id
