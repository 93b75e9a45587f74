SELECT DISTINCT date2 AS held_on, strftime(date2, '%d-%m-%y') AS date_label,
       count(*) OVER (ORDER BY date2) AS total
FROM dose_pair
WHERE type1 IS NOT NULL AND type2 IS NOT NULL
