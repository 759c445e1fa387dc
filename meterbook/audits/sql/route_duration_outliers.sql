WITH timed AS (
    SELECT
        pickup_location_id,
        dropoff_location_id,
        vendor_id,
        pickup_datetime,
        micros // 1000000 AS duration_seconds
    FROM routed
),
routes AS (
    SELECT
        pickup_location_id,
        dropoff_location_id,
        list(duration_seconds ORDER BY duration_seconds)[(count(*) + 3) // 4] AS q1_seconds,
        list(duration_seconds ORDER BY duration_seconds)[(3 * count(*) + 3) // 4] AS q3_seconds,
        count(*) AS route_trips
    FROM timed
    GROUP BY ALL
)
SELECT *
FROM timed JOIN routes USING (pickup_location_id, dropoff_location_id)
WHERE duration_seconds > q3_seconds + 3 * (q3_seconds - q1_seconds)
