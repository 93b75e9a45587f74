SELECT avg(share) AS mean, stddev_samp(share) AS stddev, mean + stddev AS estimate
FROM (
    SELECT count(*) / amount AS share FROM traced_dose
    WHERE amount <> 0
    GROUP BY held_on, station, amount
)
