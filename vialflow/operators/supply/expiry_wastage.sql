WITH expired AS (
    SELECT type_id, date_trunc('month', expires_on)::DATE AS expiry_month, amount, (
        SELECT count(*) FROM traced_dose d
        WHERE d.batch_id = b.batch_id AND d.held_on <= b.expires_on
    ) AS used
    FROM batches b
    WHERE amount > 0 AND type_id IS NOT NULL AND expires_on < DATE '2021-11-01'
)
SELECT type_id, expiry_month, count(*) AS batch_count, sum(amount)::BIGINT AS supplied,
       sum(greatest(amount - used, 0))::BIGINT AS wasted, wasted / supplied AS wasted_share
FROM expired
GROUP BY type_id, expiry_month
