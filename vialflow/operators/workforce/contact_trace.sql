WITH own_shift AS (
    SELECT station, weekday FROM shifts WHERE staff_id = '840229-NVQP5P'
),
presence (person_id, name, station, weekday) AS (
    SELECT staff_id, name, station, weekday FROM shifts JOIN staff USING (staff_id)
    WHERE staff_id <> '840229-NVQP5P'
    UNION ALL
    SELECT patient_id, name, station, dayname(held_on) FROM dose JOIN patients USING (patient_id)
    WHERE held_on BETWEEN DATE '2021-05-05' AND DATE '2021-05-14'
)
SELECT DISTINCT person_id, name
FROM presence SEMI JOIN own_shift a USING (station) SEMI JOIN own_shift b USING (weekday)
