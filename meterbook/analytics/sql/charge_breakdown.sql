SELECT
    year_month,
    charge,
    count(value) AS trips_reported,
    count(*) FILTER (value > 0) AS trips_charged,
    sum(value)::DECIMAL(20, 2) AS amount,
    (round((sum(value) * 1000000)::BIGINT / nullif(sum(total_amount) * 100, 0)::BIGINT)::BIGINT
        * 0.01)::DECIMAL(20, 2) AS pct_of_revenue
FROM trips UNPIVOT INCLUDE NULLS (value FOR charge IN (
    fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
    congestion_surcharge, airport_fee, cbd_congestion_fee
))
GROUP BY ALL
