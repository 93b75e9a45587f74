SELECT patient_id, held_on, station, batch_id, (held_on - expires_on)::INT AS days_expired,
       name, phone,
       EXISTS (FROM dose e WHERE e.patient_id = d.patient_id AND e.held_on > d.held_on)
           AS dosed_again
FROM traced_dose d LEFT JOIN patients USING (patient_id) LEFT JOIN stations USING (station)
WHERE held_on > expires_on
