SELECT
    file_year,
    file_month,
    strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month,
    date_diff('month', tpep_pickup_datetime::DATE, make_date(file_year, file_month, 1))::INT
        AS months_late,
    count(*) AS trips,
    count(*) FILTER (at_home) AS also_in_own_file,
    coalesce(sum(total_amount::VARCHAR::DECIMAL(18, 2)) FILTER (NOT at_home), 0)::DECIMAL(20, 2)
        AS lost_amount
FROM (
    SELECT
        *,
        year(tpep_pickup_datetime) = file_year AND month(tpep_pickup_datetime) = file_month AS is_home,
        bool_or(is_home) OVER (PARTITION BY
            vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
            total_amount
        ) AS at_home
    FROM loaded
)
WHERE NOT is_home
GROUP BY ALL
