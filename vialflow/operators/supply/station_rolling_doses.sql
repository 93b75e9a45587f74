SELECT station, today.held_on,
       count(*) FILTER (today.held_on = d.held_on) AS day_doses,
       count(*) FILTER (today.held_on - d.held_on BETWEEN 0 AND 6) AS week_doses,
       count(*) FILTER (today.held_on - d.held_on BETWEEN 7 AND 13) AS prior_week_doses,
       week_doses / nullif(prior_week_doses, 0) AS growth
FROM (SELECT DISTINCT station, held_on FROM dose) today JOIN dose d USING (station)
GROUP BY station, today.held_on
