SELECT a.shift_id, b.shift_id AS other_shift_id, a.resident_id, a.weekday, a.period, b.unit_id AS other_unit_id
FROM duty_shift a JOIN duty_shift b
  ON a.resident_id = b.resident_id AND a.weekday = b.weekday AND a.period = b.period AND a.unit_id <> b.unit_id
