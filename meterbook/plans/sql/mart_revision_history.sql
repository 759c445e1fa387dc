WITH
past_runs AS (
    SELECT run_date, row_number() OVER (ORDER BY run_date)::INT AS run
    FROM (SELECT DISTINCT loaded_at::DATE AS run_date FROM raw_trips)
),
further_run AS (SELECT count(*)::INT + 1 AS run FROM past_runs),
-- The whole mart after every run.
snapshots AS (
    SELECT run, vendor_id, pickup_date, count(*) AS total_trips, sum(total_amount) AS total_revenue
    FROM (
        SELECT run, vendor_id, pickup_date, total_amount
        FROM trips JOIN past_runs ON loaded_at::DATE <= run_date
        UNION ALL
        SELECT run, vendor_id, pickup_date, total_amount
        FROM valid, further_run
        WHERE edition = 'reloaded'
    )
    GROUP BY ALL
),
-- Consecutive runs with the same figures have the same distance from their rank.
spells AS (
    SELECT vendor_id, pickup_date, total_trips, total_revenue, min(run) AS first, max(run) AS last
    FROM (
        SELECT *, run - row_number() OVER (
            PARTITION BY vendor_id, pickup_date, total_trips, total_revenue ORDER BY run
        ) AS spell
        FROM snapshots
    )
    GROUP BY vendor_id, pickup_date, total_trips, total_revenue, spell
)
SELECT
    vendor_id,
    pickup_date,
    first AS from_run,
    if(last < (FROM further_run), last + 1, NULL) AS to_run,
    CASE
        WHEN lead(first) OVER (PARTITION BY vendor_id, pickup_date ORDER BY first) = last + 1
            THEN 'restated'
        WHEN last < (FROM further_run) THEN 'withdrawn'
    END AS ended_by,
    total_trips,
    total_revenue::DECIMAL(20, 2) AS total_revenue
FROM spells
