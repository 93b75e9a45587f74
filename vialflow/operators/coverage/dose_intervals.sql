WITH course AS (
    SELECT a.type_id AS type1, b.type_id AS type2, (b.held_on - a.held_on)::INT AS wait
    FROM dose_day a JOIN dose_day b USING (patient_id) JOIN patients USING (patient_id)
    WHERE a.day_number = 1 AND b.day_number = 2
)
SELECT type1, type2, count(*) AS patient_count, min(wait) AS min_days,
       median(wait) AS median_days, avg(wait) AS mean_days, max(wait) AS max_days
FROM course
WHERE type1 IS NOT NULL AND type2 IS NOT NULL
GROUP BY type1, type2
