SELECT pickup_date, vendor_name, total_trips, total_revenue, avg_trip_distance, avg_duration_minutes
FROM daily
ORDER BY total_revenue DESC, pickup_date, vendor_id NULLS LAST
LIMIT 5
