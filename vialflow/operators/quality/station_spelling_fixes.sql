SELECT content AS written_as, count(*) AS row_count, (
    SELECT if(count(*) = 1, min(station), NULL) FROM stations
    WHERE regexp_replace(trim(lower(station), ' '), ' +', ' ', 'g')
        = regexp_replace(trim(lower(content), ' '), ' +', ' ', 'g')
) AS station
FROM raw_cell
WHERE column_name IN ('station', 'to_station', 'from_station')
  AND content IS NOT NULL AND content NOT IN (SELECT station FROM stations)
GROUP BY content
