WITH RECURSIVE period AS (
    SELECT DATE '2021-05-05' + unnest(range(10))::INT AS held_on
),
presence (person_id, held_on, station) AS (
    SELECT staff_id, held_on, station
    FROM shifts JOIN staff USING (staff_id) JOIN period ON weekday = dayname(held_on)
    UNION
    SELECT patient_id, held_on, station
    FROM dose JOIN patients USING (patient_id) JOIN period USING (held_on)
),
-- The earliest date on which a chain of exactly so many meetings reaches each person.
chain AS (
    SELECT '840229-NVQP5P' AS person_id, DATE '2021-05-04' AS reached_on, 0 AS hops
    UNION ALL
    SELECT person_id, min(held_on), hops + 1
    FROM (
        SELECT DISTINCT held_on, station, hops FROM chain JOIN presence USING (person_id)
        WHERE held_on > reached_on
    ) JOIN presence USING (held_on, station)
    GROUP BY person_id, hops
)
SELECT person_id, min(reached_on) AS reached_on, min(hops) AS hops
FROM chain
WHERE person_id <> '840229-NVQP5P'
GROUP BY person_id
