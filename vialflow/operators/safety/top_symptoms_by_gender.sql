SELECT gender, symptom, count(*) AS reports
FROM diagnosis JOIN patients USING (patient_id)
WHERE gender IN ('F', 'M')
GROUP BY gender, symptom
QUALIFY row_number() OVER (PARTITION BY gender ORDER BY reports DESC, symptom) <= 3
