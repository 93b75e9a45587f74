SELECT batch_id, to_station, arrived_on, station AS recorded_station,
       to_station <> station AS misplaced
FROM batch_move JOIN batches USING (batch_id)
QUALIFY row_number() OVER (
    PARTITION BY batch_id ORDER BY arrived_on DESC, departed_on DESC, to_station
) = 1
