WITH event AS (
    SELECT held_on, 1 AS curve FROM dose_day WHERE day_number = 1
    UNION ALL
    SELECT date2, 2 FROM dose_pair WHERE type1 IS NOT NULL AND type2 IS NOT NULL
)
SELECT DISTINCT held_on,
       count(*) FILTER (curve = 1) OVER (ORDER BY held_on) AS first_total,
       count(*) FILTER (curve = 2) OVER (ORDER BY held_on) AS second_total
FROM event
