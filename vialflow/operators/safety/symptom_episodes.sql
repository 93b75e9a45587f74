WITH episode_start AS (
    SELECT patient_id, symptom, diagnosed_on AS started_on
    FROM diagnosis d
    WHERE NOT EXISTS (
        SELECT 1 FROM diagnosis e
        WHERE e.patient_id = d.patient_id AND e.symptom = d.symptom
          AND d.diagnosed_on - e.diagnosed_on BETWEEN 1 AND 14
    )
)
SELECT d.patient_id, d.symptom, started_on, max(diagnosed_on) AS ended_on, count(*) AS reports
FROM diagnosis d
ASOF JOIN episode_start s
    ON d.patient_id = s.patient_id AND d.symptom = s.symptom AND d.diagnosed_on >= s.started_on
GROUP BY d.patient_id, d.symptom, started_on
