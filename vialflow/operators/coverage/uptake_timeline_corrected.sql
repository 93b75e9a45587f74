WITH event AS (
    SELECT held_on, 1 AS curve FROM dose_day WHERE day_number = 1
    UNION ALL
    SELECT max(held_on), 2
    FROM dose_day JOIN patients USING (patient_id)
    WHERE day_number <= 2
    GROUP BY patient_id
    HAVING count(type_id) = 2
)
SELECT DISTINCT held_on,
       count(*) FILTER (curve = 1) OVER (ORDER BY held_on) AS first_total,
       count(*) FILTER (curve = 2) OVER (ORDER BY held_on) AS second_total
FROM event
