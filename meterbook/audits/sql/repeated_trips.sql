SELECT
    * EXCLUDE (loaded_at, file_year, file_month),
    count(*) AS copies,
    count(DISTINCT (file_year, file_month)) AS file_count,
    count(*) FILTER (
        trip_distance >= 0
        AND total_amount >= 0
        AND tpep_dropoff_datetime > tpep_pickup_datetime
        AND year(tpep_pickup_datetime) = file_year
        AND month(tpep_pickup_datetime) = file_month
    ) AS staged_copies
FROM loaded
GROUP BY ALL
HAVING copies > 1
