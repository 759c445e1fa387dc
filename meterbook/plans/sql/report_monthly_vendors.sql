SELECT
    year_month,
    vendor_name,
    total_trips,
    total_passengers,
    total_revenue,
    avg_fare_per_trip,
    tip_percentage AS avg_tip_percentage
FROM monthly
ORDER BY year_month DESC, total_revenue DESC
