WITH delayed AS (
    SELECT station, (min(received_at)::DATE - held_on)::INT AS delay
    FROM doses JOIN dose USING (held_on, station, patient_id)
    GROUP BY held_on, station, patient_id
)
SELECT station, count(*) AS dose_count, count(*) FILTER (delay > 7) AS late_doses,
       avg(delay) AS mean_delay, max(delay) AS max_delay
FROM delayed
GROUP BY station
