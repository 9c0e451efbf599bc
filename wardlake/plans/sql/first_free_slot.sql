-- First of the 21 weekly slots (weekday, then period, Monday and morning first) with no shift.
WITH days(weekday, d) AS (VALUES ('Segunda', 0), ('Terca', 1), ('Quarta', 2), ('Quinta', 3), ('Sexta', 4),
                                 ('Sabado', 5), ('Domingo', 6)),
periods(period, p) AS (VALUES ('Manha', 0), ('Tarde', 1), ('Noite', 2)),
slots AS (SELECT weekday, period, d * 3 + p AS slot FROM days, periods),
res AS (SELECT person_id AS resident_id FROM professional WHERE residency_year IS NOT NULL),
free AS (
  SELECT r.resident_id, s.weekday, s.period, s.slot FROM res r, slots s
  WHERE NOT EXISTS (SELECT 1 FROM duty_shift x WHERE x.resident_id = r.resident_id AND x.weekday = s.weekday
                    AND x.period = s.period)
), first AS (SELECT resident_id, min(slot) AS slot FROM free GROUP BY resident_id)
SELECT r.resident_id, s.weekday, s.period
FROM res r LEFT JOIN first f USING (resident_id) LEFT JOIN slots s ON s.slot = f.slot
