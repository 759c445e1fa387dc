WITH RECURSIVE zones AS (
    SELECT
        location_id,
        (SELECT count(*) FROM routed WHERE pickup_location_id = location_id) AS pickups,
        (
            SELECT dropoff_location_id
            FROM routed
            WHERE pickup_location_id = location_id AND dropoff_location_id <> location_id
            GROUP BY ALL
            ORDER BY count(*) DESC, dropoff_location_id
            LIMIT 1
        ) AS main_destination
    FROM (SELECT DISTINCT unnest([pickup_location_id, dropoff_location_id]) AS location_id FROM routed)
),
links AS (
    SELECT location_id AS a, main_destination AS b FROM zones WHERE main_destination IS NOT NULL
    UNION SELECT main_destination, location_id FROM zones WHERE main_destination IS NOT NULL
),
connected AS (
    SELECT location_id AS zone, location_id AS other FROM zones
    UNION SELECT zone, b FROM connected JOIN links ON a = other
)
SELECT
    z.location_id,
    z.main_destination,
    min(other) AS catchment_id,
    count(*) AS catchment_zones,
    sum(o.pickups)::BIGINT AS catchment_trips
FROM zones z JOIN connected ON zone = z.location_id JOIN zones o ON o.location_id = other
GROUP BY ALL
