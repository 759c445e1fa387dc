SELECT
    year_month,
    pickup_location_id,
    dropoff_location_id,
    sum(count(*)) OVER (PARTITION BY year_month)::BIGINT AS month_trips,
    count(*) AS estimated_trips
FROM routed
GROUP BY year_month, pickup_location_id, dropoff_location_id
QUALIFY 1000 * estimated_trips >= 3 * month_trips
