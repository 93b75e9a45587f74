SELECT staff_id, name, phone, role, vaccinated, home_station
FROM staff w
WHERE EXISTS (
    FROM shifts s JOIN sessions USING (station)
    WHERE s.staff_id = w.staff_id AND station = w.home_station
      AND held_on = DATE '2021-05-10' AND weekday = dayname(held_on)
)
