WITH recipient AS (
    SELECT type_id, count(DISTINCT patient_id) AS recipients FROM traced_dose GROUP BY type_id
)
SELECT type_id, symptom, count(DISTINCT patient_id) / recipients AS frequency
FROM traced_dose
JOIN vaccine_types USING (type_id)
JOIN recipient USING (type_id)
JOIN diagnosis USING (patient_id)
JOIN symptoms USING (symptom)
WHERE diagnosed_on >= held_on
GROUP BY type_id, symptom, recipients
