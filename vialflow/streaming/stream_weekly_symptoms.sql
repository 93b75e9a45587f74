SELECT date_trunc('week', diagnosed_on)::DATE AS week_start, symptom, criticality,
       count(*) AS reports
FROM diagnosis JOIN symptoms USING (symptom)
GROUP BY week_start, symptom, criticality
