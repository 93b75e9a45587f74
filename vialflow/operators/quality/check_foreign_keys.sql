WITH orphan (table_name, column_name, missing_value) AS (
    SELECT 'manufacturers', 'type_id', type_id
    FROM manufacturers ANTI JOIN vaccine_types USING (type_id)
    UNION ALL
    SELECT 'batches', 'type_id', type_id FROM batches ANTI JOIN vaccine_types USING (type_id)
    UNION ALL
    SELECT 'batches', 'maker_id', maker_id FROM batches ANTI JOIN manufacturers USING (maker_id)
    UNION ALL
    SELECT 'staff', 'home_station', home_station
    FROM staff ANTI JOIN stations ON station = home_station
    UNION ALL
    SELECT 'shifts', 'staff_id', staff_id FROM shifts ANTI JOIN staff USING (staff_id)
    UNION ALL
    SELECT 'sessions', 'batch_id', batch_id FROM sessions ANTI JOIN batches USING (batch_id)
)
SELECT *, count(*) AS row_count FROM orphan WHERE missing_value IS NOT NULL GROUP BY ALL
