WITH RECURSIVE profile AS (
    SELECT DISTINCT patient_id, symptom FROM diagnosis JOIN symptoms USING (symptom)
),
-- Each frequent set, once for every patient whose profile contains it.
holding AS (
    SELECT patient_id, [symptom] AS symptom_set FROM profile
    UNION ALL
    SELECT patient_id, list_append(symptom_set, symptom)
    FROM holding JOIN profile USING (patient_id)
    WHERE symptom > symptom_set[-1]
    QUALIFY 100 * count(*) OVER (PARTITION BY symptom_set, symptom)
        >= (SELECT count(DISTINCT patient_id) FROM profile)
)
SELECT symptom_set, len(symptom_set)::INT AS set_size, count(*) AS patient_count
FROM holding
WHERE len(symptom_set) >= 2
GROUP BY symptom_set
