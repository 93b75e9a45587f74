SELECT patient_id, count(*)::INT AS dose_dates, min(held_on) AS first_on,
       min(held_on) FILTER (day_number = 2) AS second_on, max(held_on) AS last_on
FROM dose_day
GROUP BY patient_id
