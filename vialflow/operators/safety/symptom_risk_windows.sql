SELECT type_id, symptom,
       count(DISTINCT (held_on, station, patient_id)) FILTER (diagnosed_on >= held_on) AS followed,
       count(DISTINCT (held_on, station, patient_id)) FILTER (diagnosed_on < held_on) AS preceded,
       followed / nullif(preceded, 0) AS ratio
FROM traced_dose JOIN diagnosis USING (patient_id) JOIN symptoms USING (symptom)
WHERE type_id IS NOT NULL AND diagnosed_on - held_on BETWEEN -14 AND 13
GROUP BY type_id, symptom
