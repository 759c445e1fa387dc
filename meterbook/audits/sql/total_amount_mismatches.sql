SELECT
    vendor_id,
    year_month,
    count(*) AS total_trips,
    count(*) FILTER (gap <> 0) AS mismatched,
    sum(gap)::DECIMAL(20, 2) AS net_gap,
    max(abs(gap))::DECIMAL(20, 2) AS largest_gap,
    (first(gap ORDER BY frequency DESC, gap) FILTER (gap <> 0))::DECIMAL(20, 2) AS common_gap
FROM (
    SELECT
        vendor_id,
        year_month,
        total_amount - list_sum([
            0, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
            congestion_surcharge, airport_fee, cbd_congestion_fee
        ]) AS gap,
        count(*) OVER (PARTITION BY vendor_id, year_month, gap) AS frequency
    FROM trips
)
GROUP BY ALL
