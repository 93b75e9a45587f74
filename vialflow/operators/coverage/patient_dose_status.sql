SELECT banded_patient.*, (date1 IS NOT NULL)::INT + (date2 IS NOT NULL)::INT AS dose_count
FROM banded_patient JOIN dose_pair USING (patient_id)
