SELECT
    location_id,
    hour_of_day,
    count(*) AS dropoffs,
    count(*) - count(wait) AS unserved,
    (list(wait ORDER BY wait) FILTER (wait IS NOT NULL))[(count(wait) + 1) // 2]
        AS median_wait_seconds,
    (list(wait ORDER BY wait) FILTER (wait IS NOT NULL))[(9 * count(wait) + 9) // 10]
        AS p90_wait_seconds
FROM (
    SELECT
        ended.dropoff_location_id AS location_id,
        hour(ended.dropoff_datetime)::INT AS hour_of_day,
        (epoch_us(begun.pickup_datetime) - epoch_us(ended.dropoff_datetime)) // 1000000 AS wait
    FROM trips ended
    ASOF LEFT JOIN trips begun
        ON ended.dropoff_location_id = begun.pickup_location_id
        AND ended.dropoff_datetime <= begun.pickup_datetime
    WHERE ended.dropoff_location_id IS NOT NULL
)
GROUP BY ALL
