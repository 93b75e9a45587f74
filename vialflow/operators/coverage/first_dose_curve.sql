SELECT DISTINCT held_on, strftime(held_on, '%d-%m-%y') AS date_label,
       count(*) OVER (ORDER BY held_on) AS total
FROM dose_day
WHERE day_number = 1
