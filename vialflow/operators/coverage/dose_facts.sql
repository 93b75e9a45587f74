SELECT d.patient_id, d.held_on, d.station, d.batch_id, d.type_id, d.maker_id,
       (1 + count(DISTINCT earlier.held_on))::INT AS dose_number,
       (d.held_on - max(earlier.held_on))::INT AS days_since_previous
FROM traced_dose d
LEFT JOIN dose_day earlier ON earlier.patient_id = d.patient_id AND earlier.held_on < d.held_on
GROUP BY d.patient_id, d.held_on, d.station, d.batch_id, d.type_id, d.maker_id
