SELECT held_on, station, count(*) AS attendees, amount, attendees / nullif(amount, 0) AS utilisation
FROM traced_dose
WHERE batch_id IS NOT NULL
GROUP BY held_on, station, amount
