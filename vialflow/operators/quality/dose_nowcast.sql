WITH received AS (
    SELECT held_on, DATE '2021-06-01' - held_on AS age, min(received_at)::DATE - held_on AS delay
    FROM doses JOIN dose USING (held_on, station, patient_id)
    WHERE received_at < DATE '2021-06-02'
    GROUP BY held_on, station, patient_id
),
open_day AS (
    SELECT held_on, count(*) AS reported,
           (SELECT avg((s.delay <= r.age)::INT) FROM received s WHERE s.age >= 60) AS completeness
    FROM received r
    WHERE age BETWEEN 0 AND 59
    GROUP BY held_on, age
)
SELECT *, reported / nullif(completeness, 0) AS estimated FROM open_day
