WITH outcome AS (
    SELECT batch_id, type_id, EXISTS (
        SELECT 1 FROM diagnosis g JOIN symptoms USING (symptom)
        WHERE g.patient_id = d.patient_id AND criticality = 1
          AND diagnosed_on - held_on BETWEEN 0 AND 7
    ) AS reacted
    FROM traced_dose d
    WHERE type_id IS NOT NULL
),
batch AS (
    SELECT batch_id, type_id, count(*) AS dose_count, count(*) FILTER (reacted) AS cases
    FROM outcome
    GROUP BY batch_id, type_id
)
SELECT *, dose_count * sum(cases) OVER product / sum(dose_count) OVER product AS expected,
       (cases + 0.5) / (expected + 0.5) AS excess_ratio
FROM batch
WINDOW product AS (PARTITION BY type_id)
