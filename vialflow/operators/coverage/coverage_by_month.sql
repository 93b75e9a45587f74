WITH patient_month AS (
    SELECT patient_id, age_group, make_date(2021, unnest(range(1, 13)), 1) AS month_start
    FROM banded_patient
    WHERE born_on IS NOT NULL
),
progress AS (
    SELECT age_group, month_start,
           count(DISTINCT held_on) FILTER (held_on <= last_day(month_start)) AS dates
    FROM patient_month LEFT JOIN dose USING (patient_id)
    GROUP BY patient_id, age_group, month_start
)
SELECT age_group, month_start, count(*) AS population,
       count(*) FILTER (dates >= 1) AS one_dose,
       count(*) FILTER (dates >= 2) AS two_doses,
       100 * one_dose / population AS one_dose_percent,
       100 * two_doses / population AS two_doses_percent
FROM progress
GROUP BY age_group, month_start
