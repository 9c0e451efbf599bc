-- Top three procedures per month and unit by distinct encounters; ties to the lower id.
WITH e AS (
  SELECT DISTINCT encounter_id, CAST(date_trunc('month', occurred_at) AS DATE) AS month, unit_id FROM encounter
), lines AS (SELECT DISTINCT encounter_id, procedure_id FROM performed),
counts AS (
  SELECT e.month, e.unit_id, l.procedure_id, count(*) AS times FROM lines l JOIN e USING (encounter_id) GROUP BY ALL
)
SELECT month, unit_id, procedure_id, times, position FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY month, unit_id ORDER BY times DESC, procedure_id) AS INTEGER) AS position
  FROM counts) WHERE position <= 3
