-- Each shift counts once per date of July 2026 with its weekday.
WITH days AS (
  SELECT CAST(d AS DATE) AS d, isodow(d) AS wd
  FROM generate_series(TIMESTAMP '2026-07-01', TIMESTAMP '2026-07-31', INTERVAL 1 DAY) g(d)
), names(weekday, wd) AS (VALUES ('Segunda', 1), ('Terca', 2), ('Quarta', 3), ('Quinta', 4), ('Sexta', 5),
                                 ('Sabado', 6), ('Domingo', 7))
SELECT u.name AS unit, pe.name AS resident, count(*) AS shifts
FROM duty_shift s JOIN names n ON n.weekday = s.weekday JOIN days ON days.wd = n.wd
JOIN care_unit u ON u.unit_id = s.unit_id JOIN person pe ON pe.person_id = s.resident_id
GROUP BY u.name, pe.name
