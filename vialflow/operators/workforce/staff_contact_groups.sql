WITH RECURSIVE roster AS (
    SELECT DISTINCT staff_id, station, weekday FROM shifts JOIN staff USING (staff_id)
),
link AS (
    SELECT DISTINCT a.staff_id, b.staff_id AS colleague_id
    FROM roster a JOIN roster b USING (station, weekday)
),
reach AS (
    SELECT staff_id, staff_id AS origin FROM staff
    UNION
    SELECT colleague_id, origin FROM reach JOIN link USING (staff_id) WHERE origin < colleague_id
)
SELECT staff_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reach
GROUP BY staff_id
