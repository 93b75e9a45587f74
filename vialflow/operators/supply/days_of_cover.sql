WITH held AS (
    SELECT station, type_id, sum(doses_left)::BIGINT AS usable FROM usable_batch GROUP BY ALL
),
used AS (
    SELECT station, type_id, count(*) AS recent FROM traced_dose
    WHERE DATE '2021-11-01' - held_on BETWEEN 1 AND 28 AND type_id IS NOT NULL
    GROUP BY ALL
)
SELECT station, type_id, coalesce(usable, 0) AS usable_doses, coalesce(recent, 0) AS recent_doses,
       28 * (usable_doses / recent) AS days_of_cover
FROM held FULL JOIN used USING (station, type_id)
