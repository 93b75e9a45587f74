WITH rostered AS (
    SELECT s.held_on, s.station, count(DISTINCT staff_id) AS workers,
           count(DISTINCT staff_id) FILTER (role = 'doctor') AS doctors
    FROM logged_session s
    LEFT JOIN (SELECT * FROM shifts JOIN staff USING (staff_id)) w
        ON w.station = s.station AND w.weekday = dayname(s.held_on)
    GROUP BY s.held_on, s.station
)
SELECT held_on, station, count(patient_id) AS attendees, workers, doctors,
       attendees / nullif(workers, 0) AS attendees_per_worker
FROM rostered LEFT JOIN dose USING (held_on, station)
GROUP BY held_on, station, workers, doctors
