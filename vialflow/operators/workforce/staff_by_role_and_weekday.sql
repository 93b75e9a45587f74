SELECT staff_id, name, phone, vaccinated, home_station
FROM staff
WHERE role = 'doctor' AND staff_id IN (SELECT staff_id FROM shifts WHERE weekday = 'Wednesday')
