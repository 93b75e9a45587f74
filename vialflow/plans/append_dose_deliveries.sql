WITH classed AS (
    SELECT date_trunc('month', received_at)::DATE AS delivery_month, CASE
        WHEN held_on IS NULL OR station IS NULL OR patient_id IS NULL THEN 'incomplete'
        WHEN min(received_at) OVER copies < delivery_month THEN 'known'
        WHEN row_number() OVER copies > 1 THEN 'repeated'
        ELSE 'appended'
    END AS outcome
    FROM doses
    WINDOW copies AS (PARTITION BY held_on, station, patient_id ORDER BY received_at)
)
SELECT delivery_month, count(*) AS rows_read,
       count(*) FILTER (outcome = 'incomplete') AS rows_incomplete,
       count(*) FILTER (outcome = 'known') AS rows_known,
       count(*) FILTER (outcome = 'repeated') AS rows_repeated,
       count(*) FILTER (outcome = 'appended') AS rows_appended,
       (sum(rows_appended) OVER (ORDER BY delivery_month))::BIGINT AS table_rows
FROM classed
GROUP BY delivery_month
