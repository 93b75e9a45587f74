SELECT banded_patient.*, least(count(DISTINCT held_on), 2)::INT AS dose_count
FROM banded_patient LEFT JOIN dose USING (patient_id)
GROUP BY ALL
