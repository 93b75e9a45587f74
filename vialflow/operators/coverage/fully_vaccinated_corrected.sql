WITH tally AS (
    SELECT patient_id, required_doses, count(*) AS had
    FROM traced_dose JOIN vaccine_types USING (type_id)
    GROUP BY patient_id, required_doses
)
SELECT patients.*, max(had) AS vaccination_status
FROM patients JOIN tally USING (patient_id)
WHERE had >= required_doses
GROUP BY ALL
