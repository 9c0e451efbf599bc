SELECT unit_id, name, kind, beds FROM care_unit
