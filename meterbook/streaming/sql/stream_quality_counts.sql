SELECT
    file_name,
    count(*) AS row_count,
    count(*) FILTER (coalesce(trip_distance < 0, true)) AS bad_distance,
    count(*) FILTER (coalesce(total_amount < 0, true)) AS bad_total,
    count(*) FILTER (coalesce(tpep_dropoff_datetime <= tpep_pickup_datetime, true)) AS bad_time_order,
    count(*) FILTER (file_name <> 'raw_' || year(tpep_pickup_datetime) || '_'
        || month(tpep_pickup_datetime) || '.parquet') AS wrong_month,
    count(*) - count(vendorid) AS null_vendor,
    count(vendorid) FILTER (vendorid NOT IN (SELECT vendor_id FROM vendor_info)) AS unlisted_vendor,
    count(payment_type) FILTER (payment_type NOT IN (SELECT payment_type FROM payment_info))
        AS unlisted_payment
FROM arriving
GROUP BY file_name
