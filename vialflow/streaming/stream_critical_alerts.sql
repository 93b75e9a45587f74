SELECT patient_id, held_on, station, symptom, diagnosed_on,
       (diagnosed_on - held_on)::INT AS days_after
FROM dose
JOIN patients USING (patient_id)
JOIN diagnosis USING (patient_id)
JOIN symptoms USING (symptom)
WHERE criticality = 1 AND days_after BETWEEN 0 AND 7
