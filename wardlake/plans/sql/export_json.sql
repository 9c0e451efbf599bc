SELECT DISTINCT encounter_id,
       CAST(json_object('encounter_id', encounter_id, 'occurred_at', strftime(occurred_at, '%d/%m/%Y %H:%M'),
                   'duration_minutes', duration_minutes, 'patient_id', patient_id, 'resident_id', resident_id,
                   'preceptor_id', preceptor_id, 'unit_id', unit_id) AS VARCHAR) AS record
FROM encounter
