SELECT staff_id, name, home_station, vaccinated, max(held_on) AS last_dose_on
FROM staff LEFT JOIN dose ON patient_id = staff_id
GROUP BY ALL
HAVING (vaccinated = 1 AND last_dose_on IS NULL) OR (vaccinated <> 1 AND last_dose_on IS NOT NULL)
