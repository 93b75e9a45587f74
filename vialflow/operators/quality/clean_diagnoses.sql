SELECT patient_id, symptom, diagnosed_on FROM diagnosis_record
