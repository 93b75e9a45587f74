SELECT station, temp_min, temp_max, count(*) AS batch_count,
       sum(doses_left)::BIGINT AS usable_doses
FROM usable_batch LEFT JOIN vaccine_types USING (type_id)
GROUP BY station, temp_min, temp_max
