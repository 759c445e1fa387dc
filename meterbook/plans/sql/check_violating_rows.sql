SELECT
    check_name,
    column_name,
    vendorid,
    tpep_pickup_datetime,
    tpep_dropoff_datetime,
    passenger_count,
    trip_distance,
    total_amount,
    file_year,
    file_month
FROM loaded, LATERAL (VALUES
    ('not_null', 'vendorid', vendorid IS NULL),
    ('not_null', 'tpep_pickup_datetime', tpep_pickup_datetime IS NULL),
    ('not_null', 'tpep_dropoff_datetime', tpep_dropoff_datetime IS NULL),
    ('is_positive', 'passenger_count', passenger_count < 0),
    ('is_positive', 'total_amount', total_amount < 0),
    ('is_positive', 'trip_distance', trip_distance < 0),
    ('time_order', 'tpep_dropoff_datetime', tpep_dropoff_datetime <= tpep_pickup_datetime)
) AS checks(check_name, column_name, violated)
WHERE violated
