SELECT table_name, column_name, row_id, length(content)::INT AS actual_chars,
       if(column_name = 'gender', 5, 100) AS max_chars
FROM raw_cell
WHERE column_name <> 'diagnosed_on' AND actual_chars > max_chars
