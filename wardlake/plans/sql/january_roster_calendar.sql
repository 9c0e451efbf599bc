WITH days AS (
  SELECT CAST(d AS DATE) AS shift_date, isodow(d) AS wd
  FROM generate_series(TIMESTAMP '2027-01-01', TIMESTAMP '2027-01-31', INTERVAL 1 DAY) g(d)
), names(weekday, wd) AS (VALUES ('Segunda', 1), ('Terca', 2), ('Quarta', 3), ('Quinta', 4), ('Sexta', 5),
                                 ('Sabado', 6), ('Domingo', 7))
SELECT s.shift_id, days.shift_date, s.unit_id, s.period, s.resident_id, s.preceptor_id
FROM duty_shift s JOIN names n USING (weekday) JOIN days ON days.wd = n.wd
