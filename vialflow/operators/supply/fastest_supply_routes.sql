WITH RECURSIVE route AS (
    SELECT from_station, to_station, min(arrived_on - departed_on) AS transit
    FROM batch_move
    WHERE arrived_on >= departed_on
    GROUP BY from_station, to_station
),
-- The least time to each station over exactly so many legs.
journey AS (
    SELECT 'Central Depot' AS station, 0::BIGINT AS transit_days, 0 AS legs
    UNION ALL
    SELECT to_station, min(transit_days + transit), legs + 1
    FROM journey JOIN route ON from_station = station
    WHERE legs < (SELECT count(DISTINCT to_station) FROM route)
    GROUP BY to_station, legs
)
SELECT station, transit_days, legs
FROM journey
WHERE station <> 'Central Depot'
QUALIFY row_number() OVER (PARTITION BY station ORDER BY transit_days, legs) = 1
