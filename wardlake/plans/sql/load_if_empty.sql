SELECT * FROM admission WHERE unit_id = 48
UNION ALL
SELECT * FROM admission WHERE unit_id = 3 AND NOT EXISTS (SELECT 1 FROM admission WHERE unit_id = 48)
