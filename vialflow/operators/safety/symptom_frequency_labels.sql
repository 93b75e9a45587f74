WITH recipient AS (
    SELECT type_id, count(DISTINCT patient_id) AS recipients FROM traced_dose GROUP BY type_id
),
labelled AS (
    SELECT type_id, symptom, count(DISTINCT patient_id) / recipients AS share,
           CASE WHEN share >= 0.1 THEN 'very common' WHEN share >= 0.05 THEN 'common'
                ELSE 'rare' END AS label
    FROM traced_dose
    JOIN vaccine_types USING (type_id)
    JOIN recipient USING (type_id)
    JOIN diagnosis USING (patient_id)
    WHERE diagnosed_on >= held_on
    GROUP BY type_id, symptom, recipients
)
SELECT symptom, criticality,
       coalesce(max(label) FILTER (type_id = 'V01'), '-') AS v01,
       coalesce(max(label) FILTER (type_id = 'V02'), '-') AS v02,
       coalesce(max(label) FILTER (type_id = 'V03'), '-') AS v03
FROM symptoms LEFT JOIN labelled USING (symptom)
GROUP BY symptom, criticality
