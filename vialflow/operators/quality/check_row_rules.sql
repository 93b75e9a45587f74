SELECT 'vaccine_types' AS table_name, type_id AS row_id, 'required_doses' AS column_name,
       required_doses::VARCHAR AS bad_value
FROM vaccine_types
WHERE required_doses < 1
UNION ALL
SELECT 'batches', batch_id, 'made_on', made_on::VARCHAR FROM batches WHERE year(made_on) < 2020
