WITH roster AS (
    SELECT DISTINCT staff_id, station, weekday FROM shifts JOIN staff USING (staff_id)
),
presence (colleague_id, patient_id, station, weekday) AS (
    SELECT staff_id, NULL, station, weekday FROM roster
    UNION
    SELECT NULL, patient_id, station, dayname(held_on) FROM dose JOIN patients USING (patient_id)
    WHERE held_on BETWEEN DATE '2021-05-05' AND DATE '2021-05-14'
)
SELECT staff_id, count(DISTINCT nullif(colleague_id, staff_id)) AS colleagues_met,
       count(DISTINCT patient_id) AS patients_met
FROM staff LEFT JOIN roster USING (staff_id) LEFT JOIN presence USING (station, weekday)
GROUP BY staff_id
