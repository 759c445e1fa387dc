SELECT
    year_month,
    row_number() OVER (
        PARTITION BY year_month
        ORDER BY sum(total_amount) DESC, pickup_location_id, dropoff_location_id
    )::INT AS route_rank,
    pickup_location_id,
    dropoff_location_id,
    count(*) AS total_trips,
    sum(total_amount)::DECIMAL(20, 2) AS total_revenue,
    ((sum(micros) + count(*) * 30000000) // (count(*) * 60000000))::BIGINT AS avg_duration_minutes
FROM routed
GROUP BY year_month, pickup_location_id, dropoff_location_id
QUALIFY route_rank <= 10
