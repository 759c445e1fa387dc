SELECT
    pickup_location_id,
    time_bucket(INTERVAL 15 MINUTE, pickup_datetime) - to_minutes(15 * quarters) AS period_start,
    count(*) AS total_trips,
    sum(total_amount)::DECIMAL(20, 2) AS total_revenue
FROM (SELECT *, unnest([0, 1, 2, 3]) AS quarters FROM trips)
GROUP BY ALL
