SELECT type_id, symptom, (diagnosed_on - held_on)::INT AS days_after, count(*) AS reports
FROM diagnosis g
ASOF JOIN dose_day d ON g.patient_id = d.patient_id AND g.diagnosed_on >= d.held_on
WHERE symptom IN (SELECT symptom FROM symptoms)
  AND type_id IS NOT NULL AND diagnosed_on - held_on <= 42
GROUP BY type_id, symptom, days_after
