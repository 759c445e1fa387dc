SELECT
    year_month,
    count(*) FILTER (held_first) AS first_held,
    count(*) FILTER (held_first AND NOT held_last) AS released,
    count(*) FILTER (held_last AND NOT held_first) AS recalled,
    count(*) FILTER (held_last) AS still_held,
    count(*) FILTER (NOT held_last) AS published_trips,
    coalesce(sum(total_amount) FILTER (NOT held_last), 0)::DECIMAL(20, 2) AS published_revenue
FROM (
    SELECT
        year_month,
        total_amount,
        vendor_id IS NULL OR passenger_count < 0 AS hopeless,
        hopeless
            OR NOT EXISTS (FROM vendor_info v WHERE v.vendor_id = trips.vendor_id)
            OR payment_type IS NOT NULL
            AND NOT EXISTS (FROM payment_info p WHERE p.payment_type = trips.payment_type)
            AS held_first,
        hopeless
            OR NOT EXISTS (
                FROM listed_labels
                WHERE file_name = 'vendor_info.csv' AND label IS NOT NULL AND code = vendor_id
            )
            OR payment_type IS NOT NULL
            AND NOT EXISTS (
                FROM listed_labels
                WHERE file_name = 'payment_info.csv' AND label IS NOT NULL AND code = payment_type
            )
            AS held_last
    FROM trips
)
GROUP BY year_month
