SELECT table_name, column_name, count(raw_cell.table_name) AS row_count,
       row_count - count(content) AS null_count
FROM declared_column LEFT JOIN raw_cell USING (table_name, column_name)
GROUP BY table_name, column_name
