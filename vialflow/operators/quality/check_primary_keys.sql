WITH keyed (table_name, key_parts, rest) AS (
    SELECT 'vaccine_types', [type_id], t::VARCHAR FROM vaccine_types t
    UNION ALL SELECT 'manufacturers', [maker_id], t::VARCHAR FROM manufacturers t
    UNION ALL SELECT 'symptoms', [symptom], t::VARCHAR FROM symptoms t
    UNION ALL SELECT 'stations', [station], t::VARCHAR FROM stations t
    UNION ALL SELECT 'batches', [batch_id], t::VARCHAR FROM batches t
    UNION ALL SELECT 'staff', [staff_id], t::VARCHAR FROM staff t
    UNION ALL SELECT 'patients', [patient_id], t::VARCHAR FROM patients t
    UNION ALL SELECT 'shifts', [weekday, staff_id], station FROM shifts
    UNION ALL SELECT 'sessions', [held_on::VARCHAR, station], batch_id FROM sessions
    UNION ALL SELECT 'transports', [batch_id, to_station, from_station, departed_on::VARCHAR],
                     arrived_on::VARCHAR FROM transports
    UNION ALL SELECT 'doses', [held_on::VARCHAR, station, patient_id], NULL FROM doses
    UNION ALL SELECT 'diagnoses', [patient_id, symptom, diagnosed_on::VARCHAR], NULL
              FROM parsed_diagnosis
)
SELECT table_name, array_to_string(key_parts, '|') AS key_text, count(*) AS copies,
       count(DISTINCT [rest]) AS variants
FROM keyed
WHERE list_count(key_parts) = len(key_parts)
GROUP BY table_name, key_parts
HAVING copies > 1
