SELECT s.held_on, s.station, s.batch_id, max(arrived_on) AS last_arrival, CASE
    WHEN last_arrival IS NULL THEN 'no_record'
    WHEN last_arrival = max(arrived_on) FILTER (to_station = s.station) THEN 'on_site'
    ELSE 'elsewhere'
END AS status
FROM session_batch s
LEFT JOIN batch_move m ON m.batch_id = s.batch_id AND m.arrived_on <= s.held_on
GROUP BY s.held_on, s.station, s.batch_id
