SELECT held_on, station, patient_id FROM dose
