SELECT
    c.vendor_id,
    c.day AS pickup_date,
    coalesce(sum(d.total_trips) FILTER (d.pickup_date = c.day), 0)::BIGINT AS total_trips,
    coalesce(sum(d.total_trips) FILTER (d.pickup_date > c.day - 7), 0)::BIGINT AS trips_7d,
    coalesce(sum(d.total_revenue) FILTER (d.pickup_date > c.day - 7), 0)::DECIMAL(20, 2) AS revenue_7d,
    coalesce(sum(d.total_trips), 0)::BIGINT AS trips_28d,
    coalesce(sum(d.total_revenue), 0)::DECIMAL(20, 2) AS revenue_28d,
    (round((revenue_28d * 100)::BIGINT / nullif(trips_28d, 0))::BIGINT * 0.01)::DECIMAL(20, 2)
        AS avg_fare_28d
FROM (
    SELECT
        vendor_id,
        unnest(generate_series(min(pickup_date), max(pickup_date), INTERVAL 1 DAY))::DATE AS day
    FROM daily
    GROUP BY vendor_id
) c
LEFT JOIN daily d
    ON d.vendor_id IS NOT DISTINCT FROM c.vendor_id AND d.pickup_date BETWEEN c.day - 27 AND c.day
GROUP BY c.vendor_id, c.day
