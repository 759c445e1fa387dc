WITH runs AS (
    SELECT run_date, (SELECT max(pickup_date) FROM trips WHERE loaded_at < run_date) AS mark
    FROM (SELECT DISTINCT loaded_at::DATE AS run_date FROM raw_trips)
),
written AS (
    SELECT run_date AS written_on, vendor_id, pickup_date, count(*) AS trips
    FROM runs JOIN trips ON loaded_at::DATE <= run_date
    WHERE coalesce(pickup_date >= mark, true)
    GROUP BY ALL
),
marts AS (
    SELECT run_date, vendor_id, pickup_date, arg_max(trips, written_on) AS trips
    FROM runs JOIN written ON written_on <= run_date
    GROUP BY ALL
)
SELECT
    run_date,
    mark,
    (SELECT count(*) FROM written WHERE written_on = run_date) AS rows_written,
    count(trips) AS mart_rows,
    coalesce(sum(trips), 0)::BIGINT AS mart_trips,
    ((SELECT count(*) FROM staged WHERE loaded_at::DATE <= run_date) - coalesce(sum(trips), 0))::BIGINT
        AS missed_trips
FROM runs LEFT JOIN marts USING (run_date)
GROUP BY run_date, mark
