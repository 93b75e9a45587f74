SELECT p.patient_id, a.held_on AS date1, a.type_id AS type1, b.held_on AS date2, b.type_id AS type2,
       coalesce(b.day_number, a.day_number, 0)::INT AS dose_count
FROM patients p
LEFT JOIN dose_day a ON a.patient_id = p.patient_id AND a.day_number = 1
LEFT JOIN dose_day b ON b.patient_id = p.patient_id AND b.day_number = 2
