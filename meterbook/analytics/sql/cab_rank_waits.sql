WITH
events AS (
    SELECT *, (moment - INTERVAL 4 HOUR)::DATE AS shift, row_number() OVER (ORDER BY moment, is_fare) AS turn
    FROM (
        SELECT dropoff_location_id AS location_id, dropoff_datetime AS moment, 0 AS is_fare FROM trips
        UNION ALL SELECT pickup_location_id, pickup_datetime, 1 FROM trips
    )
    WHERE location_id IS NOT NULL
),
counted AS (
    SELECT *, sum(1 - is_fare) OVER line AS cabs, sum(is_fare) OVER line AS fares
    FROM events
    WINDOW line AS (PARTITION BY location_id, shift ORDER BY turn)
),
queued AS (
    SELECT *, cabs - fares - least(min(cabs - fares) OVER line, 0) AS queue
    FROM counted
    WINDOW line AS (PARTITION BY location_id, shift ORDER BY turn)
),
played AS MATERIALIZED (
    SELECT
        *,
        is_fare = 1 AND lag(queue, 1, 0) OVER line > 0 AS takes_cab,
        lead(moment) OVER line IS DISTINCT FROM moment AS ends_moment
    FROM queued
    WINDOW line AS (PARTITION BY location_id, shift ORDER BY turn)
),
waited AS (
    SELECT e.*, (epoch_us(fare.moment) - epoch_us(e.moment)) // 1000000 AS wait
    FROM played e
    LEFT JOIN (SELECT location_id, shift, moment, cabs - queue AS place FROM played WHERE takes_cab) fare
        ON (fare.location_id = e.location_id AND fare.shift = e.shift)
        AND fare.place = if(e.is_fare = 0, e.cabs, NULL)
)
SELECT
    location_id,
    hour(moment)::INT AS hour_of_day,
    count(*) FILTER (is_fare = 0) AS dropoffs,
    count(*) FILTER (is_fare = 0) - count(wait) AS unserved,
    (list(wait ORDER BY wait) FILTER (wait IS NOT NULL))[(count(wait) + 1) // 2]
        AS median_wait_seconds,
    (list(wait ORDER BY wait) FILTER (wait IS NOT NULL))[(9 * count(wait) + 9) // 10]
        AS p90_wait_seconds,
    count(*) FILTER (is_fare = 1) AS pickups,
    count(*) FILTER (is_fare = 1 AND NOT takes_cab) AS pickups_without_cab,
    (max(queue) FILTER (ends_moment))::BIGINT AS longest_line
FROM waited
GROUP BY ALL
