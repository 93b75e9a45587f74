SELECT table_name, column_name, count(content) AS filled,
       count(DISTINCT content) AS distinct_values,
       coalesce(sum(length(content)), 0)::BIGINT AS total_chars
FROM declared_column LEFT JOIN raw_cell USING (table_name, column_name)
GROUP BY table_name, column_name
