SELECT
    year_month,
    ratecode_id,
    ratecode_description,
    count(*) AS total_trips,
    sum(trip_distance)::DECIMAL(20, 2) AS total_distance,
    sum(total_amount)::DECIMAL(20, 2) AS total_revenue,
    (round((total_revenue * 10000)::BIGINT / nullif(total_distance * 100, 0)::BIGINT)::BIGINT
        * 0.01)::DECIMAL(20, 2) AS revenue_per_mile,
    ((((total_distance * 100)::HUGEINT * 7200000000 + sum(micros)) // (2 * sum(micros)))::BIGINT
        * 0.01)::DECIMAL(20, 2) AS miles_per_hour
FROM trips LEFT JOIN ratecode_info USING (ratecode_id)
GROUP BY year_month, ratecode_id, ratecode_description
