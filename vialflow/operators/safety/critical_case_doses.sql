SELECT patient_id, batch_id, type_id, held_on, station
FROM traced_dose
WHERE batch_id IS NOT NULL AND patient_id IN (
    SELECT patient_id FROM diagnosis JOIN symptoms USING (symptom)
    WHERE criticality = 1 AND diagnosed_on > DATE '2021-05-10'
)
