SELECT
    file_year,
    file_month,
    column_name,
    count(*) AS row_count,
    count(*) - count(value) AS null_count,
    count(*) FILTER (value = 0) AS zero_count,
    count(*) FILTER (value < 0) AS negative_count,
    count(DISTINCT value) AS distinct_count,
    min(value) AS min_value,
    max(value) AS max_value
FROM loaded UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    passenger_count, trip_distance, ratecodeid, total_amount, fare_amount, extra, mta_tax,
    tip_amount, tolls_amount, improvement_surcharge, congestion_surcharge, airport_fee,
    cbd_congestion_fee
))
GROUP BY ALL
