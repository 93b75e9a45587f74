SELECT patient_id, opening.type_id, required_doses, count(*)::INT AS doses_had,
       max(had.held_on) AS last_on, (DATE '2021-06-01' - last_on)::INT AS days_waiting
FROM dose_day opening
JOIN vaccine_types USING (type_id)
JOIN patients USING (patient_id)
JOIN dose_day had USING (patient_id)
WHERE opening.day_number = 1 AND had.held_on <= DATE '2021-06-01'
GROUP BY patient_id, opening.type_id, required_doses
HAVING doses_had < required_doses AND days_waiting > 42
