SELECT
    grouping(year_month, vendor_id, payment_type)::INT AS rolled_up,
    year_month,
    vendor_id,
    payment_type,
    count(*) AS total_trips,
    sum(total_amount)::DECIMAL(20, 2) AS total_revenue,
    (round(sum(total_amount * 100)::BIGINT / count(*))::BIGINT * 0.01)::DECIMAL(20, 2)
        AS avg_fare_per_trip,
    count(DISTINCT pickup_location_id) AS pickup_zones
FROM trips
GROUP BY CUBE (year_month, vendor_id, payment_type)
HAVING count(*) > 0
