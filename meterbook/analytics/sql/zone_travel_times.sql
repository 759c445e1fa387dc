WITH RECURSIVE legs AS (
    SELECT
        pickup_location_id AS source,
        dropoff_location_id AS target,
        list(micros // 1000000 ORDER BY micros)[(count(*) + 1) // 2] AS seconds
    FROM routed
    WHERE pickup_location_id <> dropoff_location_id
    GROUP BY ALL
),
origin AS (
    SELECT pickup_location_id AS origin_id FROM routed GROUP BY ALL ORDER BY count(*) DESC, 1 LIMIT 1
),
zones AS (SELECT DISTINCT unnest([pickup_location_id, dropoff_location_id]) AS location_id FROM routed),
-- The quickest chain to each zone with exactly so many legs; a best chain visits no zone twice.
chains AS (
    SELECT origin_id AS location_id, 0::BIGINT AS travel_seconds, 0 AS legs FROM origin
    UNION ALL
    SELECT target, min(travel_seconds + seconds), chains.legs + 1
    FROM chains JOIN legs ON source = location_id
    WHERE chains.legs < (SELECT count(*) FROM zones)
    GROUP BY target, chains.legs
)
SELECT
    location_id,
    (SELECT origin_id FROM origin) AS origin_id,
    min(travel_seconds) AS travel_seconds,
    first(legs ORDER BY travel_seconds, legs) AS legs
FROM zones LEFT JOIN chains USING (location_id)
GROUP BY location_id
