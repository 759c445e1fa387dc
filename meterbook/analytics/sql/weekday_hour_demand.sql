SELECT
    location_id,
    isodow(moment)::INT AS day_of_week,
    hour(moment)::INT AS hour_of_day,
    count(*) FILTER (flow < 0) AS pickups,
    count(*) FILTER (flow > 0) AS dropoffs,
    sum(flow)::BIGINT AS net_inflow
FROM (
    SELECT pickup_location_id AS location_id, pickup_datetime AS moment, -1 AS flow FROM trips
    UNION ALL
    SELECT dropoff_location_id, dropoff_datetime, 1 FROM trips
)
WHERE location_id IS NOT NULL
GROUP BY ALL
