WITH contribution AS (
    SELECT coalesce(d.station, b.station) AS station, b.amount - count(d.patient_id) AS remainder
    FROM batches b LEFT JOIN traced_dose d USING (batch_id)
    WHERE b.amount IS NOT NULL AND b.type_id IS NOT NULL AND b.station IS NOT NULL
      AND (d.station IS NOT NULL OR NOT EXISTS (FROM sessions s WHERE s.batch_id = b.batch_id))
    GROUP BY b.batch_id, b.amount, b.station, d.station
)
SELECT station, sum(remainder)::BIGINT AS doses_left FROM contribution GROUP BY ALL
