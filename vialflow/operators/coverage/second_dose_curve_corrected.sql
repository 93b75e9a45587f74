SELECT DISTINCT b.held_on, strftime(b.held_on, '%d-%m-%y') AS date_label,
       count(*) OVER (ORDER BY b.held_on) AS total
FROM dose_day a JOIN dose_day b USING (patient_id) JOIN patients USING (patient_id)
WHERE a.day_number = 1 AND b.day_number = 2 AND a.type_id IS NOT NULL AND b.type_id IS NOT NULL
