SELECT batch_id, amount, count(*) AS given,
       list(held_on ORDER BY held_on)[greatest(amount, 0) + 1] AS overdrawn_on
FROM traced_dose
GROUP BY batch_id, amount
HAVING given > amount
