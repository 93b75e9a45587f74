WITH batch AS (
    SELECT station, type_id,
           amount - (SELECT count(*) FROM traced_dose d WHERE d.batch_id = b.batch_id) AS remainder
    FROM batches b
    WHERE amount IS NOT NULL AND type_id IS NOT NULL AND station IS NOT NULL
)
SELECT station, type_id, sum(remainder)::BIGINT AS doses_left,
       (sum(sum(remainder)) OVER (PARTITION BY station))::BIGINT AS station_total
FROM batch
GROUP BY station, type_id
