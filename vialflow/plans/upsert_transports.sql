SELECT batch_id, to_station, from_station, departed_on,
       last(arrived_on ORDER BY received_at, arrived_on) FILTER (arrived_on IS NOT NULL)
           AS arrived_on,
       max(received_at)::DATE AS last_received_on
FROM transports
WHERE batch_id IS NOT NULL AND to_station IS NOT NULL AND from_station IS NOT NULL
  AND departed_on IS NOT NULL
GROUP BY batch_id, to_station, from_station, departed_on
