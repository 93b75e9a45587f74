SELECT country, date_trunc('month', held_on)::DATE AS month_start, count(*) AS dose_count,
       count(DISTINCT patient_id) AS patient_count
FROM traced_dose d JOIN manufacturers USING (maker_id)
WHERE d.type_id = 'V01' AND country IS NOT NULL
GROUP BY country, month_start
