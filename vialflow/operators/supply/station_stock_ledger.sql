WITH shipment AS (
    SELECT batch_move.*, amount FROM batch_move JOIN batches USING (batch_id)
    WHERE amount IS NOT NULL
),
entry (station, ledger_on, came, went, used) AS (
    SELECT to_station, arrived_on, amount, 0, 0 FROM shipment
    UNION ALL SELECT from_station, departed_on, 0, amount, 0 FROM shipment
    UNION ALL SELECT station, held_on, 0, 0, 1 FROM dose
)
SELECT station, ledger_on,
       sum(came)::BIGINT AS received, sum(went)::BIGINT AS sent, sum(used)::BIGINT AS given,
       (sum(received - sent - given) OVER (PARTITION BY station ORDER BY ledger_on))::BIGINT
           AS balance
FROM entry
GROUP BY station, ledger_on
