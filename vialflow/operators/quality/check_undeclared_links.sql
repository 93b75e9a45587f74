WITH link (link, parent) AS (
    VALUES ('batches.station', 'stations.station'), ('shifts.station', 'stations.station'),
           ('sessions.station', 'stations.station'), ('doses.station', 'stations.station'),
           ('transports.to_station', 'stations.station'),
           ('transports.from_station', 'stations.station'),
           ('transports.batch_id', 'batches.batch_id'), ('doses.patient_id', 'patients.patient_id'),
           ('diagnoses.patient_id', 'patients.patient_id'),
           ('diagnoses.symptom', 'symptoms.symptom'), ('doses.session', 'sessions.session')
),
held (place, content) AS (
    SELECT table_name || '.' || column_name, content FROM raw_cell
    UNION ALL SELECT 'doses.session', held_on || station FROM doses
    UNION ALL SELECT 'sessions.session', held_on || station FROM sessions
),
checked AS (
    SELECT link, child.content,
           NOT EXISTS (FROM held WHERE place = parent AND content = child.content) AS orphan
    FROM link LEFT JOIN held child ON child.place = link
)
SELECT link, count(content) AS rows_checked, count(content) FILTER (orphan) AS orphan_rows,
       count(DISTINCT content) FILTER (orphan) AS orphan_values
FROM checked
GROUP BY link
