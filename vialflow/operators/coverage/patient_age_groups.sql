SELECT patient_id, name, born_on, gender, age_group FROM banded_patient
