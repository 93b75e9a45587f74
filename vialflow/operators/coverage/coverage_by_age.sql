WITH cell AS (
    SELECT age_group, (date1 IS NOT NULL)::INT + (date2 IS NOT NULL)::INT AS dose_count,
           100 * count(*) / sum(count(*)) OVER (PARTITION BY age_group) AS share
    FROM banded_patient JOIN dose_pair USING (patient_id)
    WHERE born_on IS NOT NULL
    GROUP BY age_group, dose_count
)
SELECT dose_count,
       max(share) FILTER (age_group = '0-10') AS age_0_10,
       max(share) FILTER (age_group = '10-20') AS age_10_20,
       max(share) FILTER (age_group = '20-40') AS age_20_40,
       max(share) FILTER (age_group = '40-60') AS age_40_60,
       max(share) FILTER (age_group = '60+') AS age_60_plus
FROM cell
GROUP BY dose_count
