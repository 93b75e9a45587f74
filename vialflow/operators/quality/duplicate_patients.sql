WITH person AS (
    SELECT patient_id, born_on, regexp_replace(trim(lower(name), ' '), ' +', ' ', 'g') AS spelt
    FROM patients
    WHERE trim(name, ' ') <> ''
),
-- Every position at which two people with the same birthday could differ.
candidate AS (
    SELECT a.patient_id, b.patient_id AS other_id, born_on, a.spelt AS x, b.spelt AS y,
           unnest(range(length(a.spelt) + 1)) AS cut
    FROM person a JOIN person b USING (born_on)
    WHERE a.patient_id < b.patient_id AND abs(length(a.spelt) - length(b.spelt)) <= 1
)
SELECT DISTINCT patient_id, other_id, born_on, (x <> y)::INT AS edits
FROM candidate
WHERE left(x, cut) = left(y, cut) AND (
    substr(x, cut + 2) IN (substr(y, cut + 1), substr(y, cut + 2))
    OR substr(x, cut + 1) = substr(y, cut + 2)
)
