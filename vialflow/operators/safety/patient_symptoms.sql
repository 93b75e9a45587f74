-- The row index is left out, as its order is not fixed.
SELECT patient_id, gender, born_on, symptom, diagnosed_on
FROM diagnosis JOIN patients USING (patient_id)
