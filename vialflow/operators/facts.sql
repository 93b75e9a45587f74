-- The terms that the SQL definitions of the queries share.
WITH dose AS (
    SELECT DISTINCT held_on, station, patient_id
    FROM doses
    WHERE held_on IS NOT NULL AND station IS NOT NULL AND patient_id IS NOT NULL
),
logged_session AS (
    SELECT held_on, station, min(batch_id) AS batch_id
    FROM sessions
    WHERE held_on IS NOT NULL AND station IS NOT NULL
    GROUP BY held_on, station
),
session_batch AS (
    SELECT s.held_on, s.station, b.batch_id, b.amount, b.type_id, b.maker_id, b.expires_on
    FROM logged_session s JOIN batches b USING (batch_id)
),
-- Every dose, with the columns of its batch or nulls.
traced_dose AS (
    SELECT * FROM dose LEFT JOIN session_batch USING (held_on, station)
),
-- One dose per patient and date, numbered from the patient's first date.
dose_day AS (
    SELECT *, dense_rank() OVER (PARTITION BY patient_id ORDER BY held_on) AS day_number
    FROM traced_dose
    QUALIFY row_number() OVER (PARTITION BY patient_id, held_on ORDER BY station) = 1
),
-- Every earlier and later dose of each registered patient.
dose_pair AS (
    SELECT a.patient_id, a.held_on AS date1, a.type_id AS type1,
           b.held_on AS date2, b.type_id AS type2
    FROM traced_dose a
    JOIN traced_dose b ON a.patient_id = b.patient_id AND a.held_on < b.held_on
    WHERE a.patient_id IN (SELECT patient_id FROM patients)
    UNION
    SELECT p.patient_id, d.held_on, d.type_id, NULL, NULL
    FROM patients p LEFT JOIN traced_dose d USING (patient_id)
    WHERE p.patient_id NOT IN (SELECT patient_id FROM dose_day WHERE day_number = 2)
),
-- Every patient, with their age band on 1 June 2021.
banded_patient AS (
    SELECT *, CASE
        WHEN born_on > DATE '2010-06-01' THEN '0-10'
        WHEN born_on > DATE '2000-06-01' THEN '10-20'
        WHEN born_on > DATE '1980-06-01' THEN '20-40'
        WHEN born_on > DATE '1960-06-01' THEN '40-60'
        WHEN born_on IS NOT NULL THEN '60+'
    END AS age_group
    FROM patients
),
batch_move AS (
    SELECT DISTINCT batch_id, to_station, from_station, arrived_on, departed_on
    FROM transports
    WHERE batch_id IS NOT NULL AND to_station IS NOT NULL AND from_station IS NOT NULL
      AND arrived_on IS NOT NULL AND departed_on IS NOT NULL
),
-- Every move that has begun; one with no arrival on record never ends.
departure AS (
    SELECT batch_id, to_station, from_station, departed_on,
           coalesce(max(arrived_on), DATE '9999-12-31') AS arrived_on
    FROM transports
    WHERE batch_id IS NOT NULL AND to_station IS NOT NULL AND from_station IS NOT NULL
      AND departed_on IS NOT NULL
    GROUP BY batch_id, to_station, from_station, departed_on
),
-- The unexpired batches with doses left on the morning of 1 November 2021, and where they are.
usable_batch AS (
    SELECT * FROM (
        SELECT batch_id, type_id, expires_on, coalesce(
            (SELECT last(to_station ORDER BY departed_on, arrived_on, to_station) FROM departure m
             WHERE m.batch_id = b.batch_id AND departed_on < DATE '2021-11-01'),
            (SELECT first(from_station ORDER BY departed_on, from_station) FROM departure m
             WHERE m.batch_id = b.batch_id),
            station
        ) AS station, amount - (
            SELECT count(*) FROM traced_dose d
            WHERE d.batch_id = b.batch_id AND held_on < DATE '2021-11-01'
        ) AS doses_left
        FROM batches b
        WHERE expires_on >= DATE '2021-11-01' AND coalesce(made_on < DATE '2021-11-01', true)
    )
    WHERE doses_left > 0 AND station IS NOT NULL AND type_id IS NOT NULL
),
-- Every row of the diagnosis log; the date is null where it is unreadable.
parsed_diagnosis AS (
    SELECT patient_id, symptom, CASE
        WHEN typed LIKE '%0000%' THEN NULL
        WHEN regexp_full_match(typed, '\d{4}-\d\d?-\d\d?( ([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d)?')
            THEN try_strptime(split_part(typed, ' ', 1), '%Y-%m-%d')
        WHEN regexp_full_match(typed, '\d{4}\.\d\d?\.\d\d?')
            THEN try_strptime(typed, '%Y.%m.%d')
        WHEN regexp_full_match(typed, '\d\d?/\d\d?/\d{4}')
            THEN coalesce(try_strptime(typed, '%m/%d/%Y'), try_strptime(typed, '%d/%m/%Y'))
    END::DATE AS diagnosed_on
    FROM (SELECT patient_id, symptom, trim(diagnosed_on, ' ') AS typed FROM diagnoses)
),
diagnosis_record AS (
    SELECT * FROM parsed_diagnosis
    WHERE patient_id IS NOT NULL AND symptom IS NOT NULL AND diagnosed_on IS NOT NULL
),
diagnosis AS (
    SELECT DISTINCT * FROM diagnosis_record
),
raw_row (table_name, cells) AS (
    SELECT 'vaccine_types', t::MAP(VARCHAR, VARCHAR) FROM vaccine_types t
    UNION ALL SELECT 'manufacturers', t::MAP(VARCHAR, VARCHAR) FROM manufacturers t
    UNION ALL SELECT 'symptoms', t::MAP(VARCHAR, VARCHAR) FROM symptoms t
    UNION ALL SELECT 'stations', t::MAP(VARCHAR, VARCHAR) FROM stations t
    UNION ALL SELECT 'batches', t::MAP(VARCHAR, VARCHAR) FROM batches t
    UNION ALL SELECT 'staff', t::MAP(VARCHAR, VARCHAR) FROM staff t
    UNION ALL SELECT 'patients', t::MAP(VARCHAR, VARCHAR) FROM patients t
    UNION ALL SELECT 'shifts', t::MAP(VARCHAR, VARCHAR) FROM shifts t
    UNION ALL SELECT 'sessions', t::MAP(VARCHAR, VARCHAR) FROM sessions t
    UNION ALL SELECT 'transports', t::MAP(VARCHAR, VARCHAR) FROM transports t
    UNION ALL SELECT 'doses', t::MAP(VARCHAR, VARCHAR) FROM doses t
    UNION ALL SELECT 'diagnoses', t::MAP(VARCHAR, VARCHAR) FROM diagnoses t
),
declared_column AS (
    SELECT table_name, column_name FROM information_schema.columns
    WHERE column_name <> 'received_at' AND table_name IN (
        'vaccine_types', 'manufacturers', 'symptoms', 'stations', 'batches', 'staff', 'patients',
        'shifts', 'sessions', 'transports', 'doses', 'diagnoses'
    )
),
-- Every cell of the declared columns as text, with the first cell of its row.
raw_cell AS (
    SELECT * FROM (
        SELECT table_name, map_values(cells)[1] AS row_id,
               unnest(map_keys(cells)) AS column_name, unnest(map_values(cells)) AS content
        FROM raw_row
    )
    WHERE column_name <> 'received_at'
)
