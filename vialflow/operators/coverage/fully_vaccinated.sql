WITH per_day AS (
    SELECT held_on, required_doses, count(*) AS session_count
    FROM session_batch JOIN vaccine_types USING (type_id)
    GROUP BY held_on, required_doses
),
tally AS (
    SELECT patient_id, required_doses, sum(session_count)::BIGINT AS vaccination_status
    FROM dose JOIN per_day USING (held_on)
    GROUP BY patient_id, required_doses
)
SELECT patients.*, vaccination_status
FROM patients JOIN tally USING (patient_id)
WHERE vaccination_status = required_doses
