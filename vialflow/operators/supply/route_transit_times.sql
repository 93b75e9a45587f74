WITH timed AS (
    SELECT *, (arrived_on - departed_on)::INT AS transit FROM batch_move
)
SELECT from_station, to_station, count(*) AS moves,
       coalesce(sum(amount), 0)::BIGINT AS doses_moved, avg(transit) AS mean_days,
       list(transit ORDER BY transit)[(9 * count(*) + 9) // 10] AS p90_days,
       max(transit) AS max_days
FROM timed LEFT JOIN batches USING (batch_id)
WHERE transit >= 0
GROUP BY from_station, to_station
