SELECT
    pickup_location_id,
    year_month,
    count(*) AS total_trips,
    sum(total_amount)::DECIMAL(20, 2) AS total_revenue,
    list(total_amount ORDER BY total_amount)[(count(*) + 1) // 2] AS median_total,
    list(total_amount ORDER BY total_amount)[(19 * count(*) + 19) // 20] AS p95_total,
    count(DISTINCT dropoff_location_id) AS destinations,
    count(DISTINCT pickup_date) AS active_days
FROM trips
GROUP BY ALL
