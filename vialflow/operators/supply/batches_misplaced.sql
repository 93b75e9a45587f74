SELECT batch_id, station, to_station, phone
FROM batch_move JOIN batches USING (batch_id) JOIN stations USING (station)
QUALIFY rank() OVER (PARTITION BY batch_id ORDER BY arrived_on DESC) = 1 AND station <> to_station
