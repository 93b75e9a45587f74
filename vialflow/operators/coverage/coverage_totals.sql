SELECT age_group, count(*) AS entries, 100::DOUBLE AS total_percent
FROM banded_patient JOIN dose_pair USING (patient_id)
WHERE born_on IS NOT NULL
GROUP BY age_group
