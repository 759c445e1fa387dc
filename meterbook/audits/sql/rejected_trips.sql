SELECT
    file_year,
    file_month,
    CASE
        WHEN coalesce(trip_distance < 0, true) THEN 'distance'
        WHEN coalesce(total_amount < 0, true) THEN 'total'
        WHEN coalesce(tpep_dropoff_datetime <= tpep_pickup_datetime, true) THEN 'time_order'
        WHEN (year(tpep_pickup_datetime), month(tpep_pickup_datetime)) <> (file_year, file_month)
            THEN 'month'
        ELSE 'kept'
    END AS reason,
    count(*) AS row_count,
    (round(10000 * count(*) / sum(count(*)) OVER (PARTITION BY file_year, file_month))::BIGINT
        * 0.01)::DECIMAL(5, 2) AS pct_of_month
FROM loaded
GROUP BY file_year, file_month, reason
