SELECT batch_id, from_station, to_station, departed_on, arrived_on,
       coalesce(from_station <> lag(to_station) OVER chain, false) AS wrong_origin,
       coalesce(departed_on < lag(arrived_on) OVER chain, false) AS left_early,
       arrived_on < departed_on AS backwards
FROM batch_move
WINDOW chain AS (PARTITION BY batch_id ORDER BY departed_on, arrived_on, from_station, to_station)
QUALIFY wrong_origin OR left_early OR backwards
