SELECT patient_id, held_on, station, type_id,
       (dense_rank() OVER (PARTITION BY patient_id ORDER BY held_on))::INT AS dose_number,
       count(*) OVER (PARTITION BY patient_id, held_on) > 1 AS same_day,
       EXISTS (
           FROM dose e WHERE e.patient_id = d.patient_id AND d.held_on - e.held_on BETWEEN 1 AND 13
       ) AS too_soon,
       coalesce(dose_number > required_doses, false) AS beyond_course
FROM traced_dose d JOIN patients USING (patient_id) LEFT JOIN vaccine_types USING (type_id)
QUALIFY same_day OR too_soon OR beyond_course
