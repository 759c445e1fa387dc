SELECT
    year_month,
    payment_type,
    payment_type_description,
    count(*) AS total_trips,
    sum(total_amount)::DECIMAL(20, 2) AS total_revenue,
    (round(10000 * count(*) / sum(count(*)) OVER (PARTITION BY year_month))::BIGINT
        * 0.01)::DECIMAL(12, 2) AS trip_share,
    (round((sum(tip_amount) * 1000000)::BIGINT / nullif(sum(fare_amount) * 100, 0)::BIGINT)::BIGINT
        * 0.01)::DECIMAL(12, 2) AS tip_percentage
FROM trips LEFT JOIN payment_info USING (payment_type)
GROUP BY year_month, payment_type, payment_type_description
