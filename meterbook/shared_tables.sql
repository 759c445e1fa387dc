-- Common tables for the statements of all queries. Amounts pass through text to be rounded as
-- written. Quotients of whole cents are rounded as doubles, which is exact below 2^52.
WITH
loaded AS (
    SELECT if(typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan', NULL, COLUMNS(*))
    FROM raw_trips
),
arriving AS (
    SELECT if(typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan', NULL, COLUMNS(*))
    FROM source_trips
),
monthly_files AS (
    SELECT
        file_name,
        regexp_extract(file_name, '[0-9]{4}')::INT AS file_year,
        regexp_extract(file_name, '_([0-9]+)[.]', 1)::INT AS file_month
    FROM (SELECT file_name FROM source_trips UNION SELECT file_name FROM file_columns)
    WHERE regexp_full_match(file_name, 'raw_[1-9][0-9]{3}_([1-9]|1[0-2])[.]parquet')
),
offered AS (
    SELECT arriving.* EXCLUDE (file_name), TIMESTAMP '2025-06-15' AS loaded_at, file_year, file_month
    FROM arriving JOIN monthly_files USING (file_name)
),
-- The raw rows as loaded, as offered, and after the offered files have replaced their months.
editions AS (
    SELECT 'loaded' AS edition, * FROM loaded
    UNION ALL SELECT 'offered', * FROM offered
    UNION ALL SELECT 'reloaded', * FROM offered
    UNION ALL SELECT 'reloaded', loaded.* FROM loaded ANTI JOIN offered USING (file_year, file_month)
),
valid AS (
    SELECT
        edition,
        vendorid AS vendor_id,
        tpep_pickup_datetime AS pickup_datetime,
        tpep_dropoff_datetime AS dropoff_datetime,
        coalesce(round_even(passenger_count, 0)::INT, 0) AS passenger_count,
        trip_distance::VARCHAR::DECIMAL(10, 2) AS trip_distance,
        round_even(ratecodeid, 0)::INT AS ratecode_id,
        store_and_fwd_flag,
        pulocationid AS pickup_location_id,
        dolocationid AS dropoff_location_id,
        payment_type,
        COLUMNS('^(extra|.*_(amount|tax|surcharge|fee))$')::VARCHAR::DECIMAL(10, 2) AS '\1',
        loaded_at,
        file_year,
        file_month,
        tpep_pickup_datetime::DATE AS pickup_date,
        strftime(tpep_pickup_datetime, '%Y-%m') AS year_month,
        epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime) AS micros
    FROM editions
    WHERE editions.trip_distance >= 0
        AND editions.total_amount >= 0
        AND tpep_dropoff_datetime > tpep_pickup_datetime
        AND year(tpep_pickup_datetime) = file_year
        AND month(tpep_pickup_datetime) = file_month
),
trips AS (SELECT * EXCLUDE (edition) FROM valid WHERE edition = 'loaded'),
routed AS (
    SELECT * FROM trips WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
),
staged AS (SELECT * EXCLUDE (pickup_date, year_month, micros) FROM trips),
enriched AS (
    SELECT staged.*, vendor_name, payment_type_description, ratecode_description
    FROM staged
    LEFT JOIN vendor_info USING (vendor_id)
    LEFT JOIN payment_info USING (payment_type)
    LEFT JOIN ratecode_info USING (ratecode_id)
),
-- Both marts of each edition; the monthly rows have no pickup_date.
measured AS (
    SELECT
        edition,
        vendor_id,
        vendor_name,
        pickup_date,
        count(*) AS total_trips,
        sum(passenger_count)::BIGINT AS total_passengers,
        sum(trip_distance)::DECIMAL(12, 2) AS total_distance,
        sum(total_amount)::DECIMAL(12, 2) AS total_revenue,
        (round(sum(total_amount * 100)::BIGINT / count(*))::BIGINT * 0.01)::DECIMAL(12, 2)
            AS avg_fare_per_trip,
        sum(tip_amount)::DECIMAL(20, 2) AS total_tips,
        (round(sum(tip_amount * 100)::BIGINT / count(tip_amount))::BIGINT * 0.01)::DECIMAL(12, 2)
            AS avg_tip_amount,
        (round(sum(trip_distance * 100)::BIGINT / count(*))::BIGINT * 0.01)::DECIMAL(12, 2)
            AS avg_trip_distance,
        (round((sum(tip_amount) * 1000000)::BIGINT / nullif(sum(fare_amount) * 100, 0)::BIGINT)::BIGINT
            * 0.01)::DECIMAL(12, 2) AS tip_percentage,
        ((sum(micros) + count(*) * 30000000) // (count(*) * 60000000))::BIGINT
            AS avg_duration_minutes,
        year_month
    FROM valid LEFT JOIN vendor_info USING (vendor_id)
    GROUP BY edition, vendor_id, vendor_name, year_month, ROLLUP (pickup_date)
),
daily_marts AS (SELECT * EXCLUDE (year_month) FROM measured WHERE pickup_date IS NOT NULL),
monthly_marts AS (SELECT * EXCLUDE (pickup_date) FROM measured WHERE pickup_date IS NULL),
daily AS (SELECT * EXCLUDE (edition) FROM daily_marts WHERE edition = 'loaded'),
monthly AS (SELECT * EXCLUDE (edition) FROM monthly_marts WHERE edition = 'loaded'),
updated_daily AS (
    SELECT * EXCLUDE (edition)
    FROM daily_marts
    WHERE edition = 'loaded'
        OR edition = 'reloaded'
        AND coalesce(pickup_date >= (SELECT max(pickup_date) FROM daily), true)
    QUALIFY edition = max(edition) OVER (PARTITION BY vendor_id, pickup_date)
),
check_counts AS (
    SELECT 'staged' AS table_name, unnest([
        ('not_null', 'vendor_id', count(*) - count(vendor_id)),
        ('not_null', 'pickup_datetime', count(*) - count(pickup_datetime)),
        ('not_null', 'dropoff_datetime', count(*) - count(dropoff_datetime)),
        ('is_positive', 'passenger_count', count(*) FILTER (passenger_count < 0)),
        ('is_positive', 'total_amount', count(*) FILTER (total_amount < 0)),
        ('is_positive', 'trip_distance', count(*) FILTER (trip_distance < 0)),
        ('time_order', 'dropoff_datetime', count(*) FILTER (dropoff_datetime <= pickup_datetime))
    ]) AS result
    FROM staged
    UNION ALL
    SELECT 'daily', unnest([
        ('not_null', 'vendor_id', count(*) - count(vendor_id)),
        ('not_null', 'pickup_date', count(*) - count(pickup_date)),
        ('not_null', 'total_trips', count(*) - count(total_trips)),
        ('not_null', 'total_passengers', count(*) - count(total_passengers)),
        ('not_null', 'total_distance', count(*) - count(total_distance)),
        ('not_null', 'total_revenue', count(*) - count(total_revenue)),
        ('not_null', 'avg_trip_distance', count(*) - count(avg_trip_distance)),
        ('not_null', 'avg_duration_minutes', count(*) - count(avg_duration_minutes))
    ])
    FROM daily
    UNION ALL
    SELECT 'monthly', unnest([
        ('not_null', 'vendor_id', count(*) - count(vendor_id)),
        ('not_null', 'vendor_name', count(*) - count(vendor_name)),
        ('not_null', 'year_month', count(*) - count(year_month)),
        ('not_null', 'total_trips', count(*) - count(total_trips)),
        ('not_null', 'total_revenue', count(*) - count(total_revenue)),
        ('is_positive', 'total_trips', count(*) FILTER (total_trips < 0)),
        ('is_positive', 'total_revenue', count(*) FILTER (total_revenue < 0))
    ])
    FROM monthly
),
calendar AS (
    SELECT
        strftime(first_day, '%Y-%m') AS year_month,
        year(first_day)::INT AS file_year,
        month(first_day)::INT AS file_month
    FROM generate_series(DATE '2024-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) AS t(first_day)
),
bounds AS (
    SELECT
        run_id,
        force_reprocess,
        list_transform([start_period, end_period], lambda bound, place: CASE
            WHEN coalesce(start_period, '') = '' OR coalesce(end_period, '') = ''
                THEN make_date(year(requested_at), if(place = 1, 1, 12), 1)
            WHEN regexp_full_match(bound, '[0-9]{4}-(0?[1-9]|1[0-2])') AND bound NOT LIKE '0000%'
                THEN try_strptime(bound, '%Y-%m')::DATE
        END) AS ends
    FROM run_requests
),
requested AS (
    SELECT
        run_id,
        force_reprocess,
        strftime(first_day, '%Y-%m') AS year_month,
        year(first_day)::INT AS file_year,
        month(first_day)::INT AS file_month,
        strftime(first_day, '%Y-%m') || '.parquet' AS source_name,
        'raw_' || year(first_day) || '_' || month(first_day) || '.parquet' AS landed_name
    FROM (SELECT *, unnest(generate_series(ends[1], ends[2], INTERVAL 1 MONTH)) AS first_day FROM bounds)
),
listed_labels AS (
    SELECT
        file_name,
        line_no,
        trim(split_part(line_text, ',', 1), '"')::BIGINT AS code,
        substr(line_text, strpos(line_text, ',') + 1) AS field,
        nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '') AS label
    FROM lookup_lines
    WHERE line_no > 1
        AND file_name IN ('vendor_info.csv', 'payment_info.csv', 'ratecode_info.csv')
        AND regexp_full_match(line_text, '([0-9]{1,18}|"[0-9]{1,18}"),("([^"]|"")*"|[^",][^,]*|)')
),
headers AS (
    SELECT *, lower(regexp_replace(column_name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS field_name
    FROM file_columns
),
trip_fields AS (
    SELECT
        column_name AS field_name,
        replace(replace(lower(column_type), 'varchar', 'string'), 'timestamp', 'timestamp_ntz')
            AS field_type
    FROM (DESCRIBE SELECT * EXCLUDE (loaded_at, file_year, file_month) FROM raw_trips)
),
blocked_files AS (
    SELECT DISTINCT file_name
    FROM headers
    GROUP BY file_name, field_name
    HAVING count(*) > 1 OR field_name NOT IN (SELECT field_name FROM trip_fields)
)
