WITH
days AS (
    SELECT
        file_year,
        file_month,
        count(*) FILTER (edition = 'loaded') AS was,
        count(*) FILTER (edition = 'offered') AS comes,
        coalesce(sum(total_amount) FILTER (edition = 'loaded') * 100, 0)::HUGEINT AS cents_was,
        coalesce(sum(total_amount) FILTER (edition = 'offered') * 100, 0)::HUGEINT AS cents_comes
    FROM valid
    GROUP BY file_year, file_month, vendor_id, pickup_date
),
months AS (
    SELECT
        file_year,
        file_month,
        coalesce(sum(was), 0) AS old_trips,
        coalesce(sum(comes), 0) AS new_trips,
        coalesce(sum(cents_was), 0) AS old_cents,
        coalesce(sum(cents_comes), 0) AS new_cents,
        coalesce(sum(was - comes) FILTER (was > comes), 0) AS lost,
        coalesce(sum(comes - was) FILTER (comes > was AND was > 0), 0) AS gained,
        coalesce(sum(abs((2 * cents_comes * was + comes) // nullif(2 * comes, 0) - cents_was)), 0)
            AS repriced
    FROM monthly_files LEFT JOIN days USING (file_year, file_month)
    GROUP BY ALL
),
sizes AS (
    SELECT
        file_year,
        file_month,
        count(*) FILTER (edition = 'loaded') AS old_rows,
        count(*) FILTER (edition = 'offered') AS new_rows
    FROM editions
    GROUP BY ALL
),
impact AS (
    SELECT
        *,
        list_transform(
            [[lost, old_trips], [gained, old_trips], [repriced, old_cents], [new_rows - new_trips, new_rows]],
            lambda f: ((20000 * f[1] + f[2]) // nullif(2 * f[2], 0))::BIGINT * 0.01
        )::DECIMAL(20, 2)[] AS shares
    FROM months LEFT JOIN sizes USING (file_year, file_month)
)
SELECT
    printf('%04d-%02d', file_year, file_month) AS year_month,
    old_trips::BIGINT AS loaded_trips,
    new_trips::BIGINT AS delivered_trips,
    (old_cents::BIGINT * 0.01)::DECIMAL(20, 2) AS loaded_revenue,
    (new_cents::BIGINT * 0.01)::DECIMAL(20, 2) AS delivered_revenue,
    shares[1] AS lost_pct,
    shares[2] AS gained_pct,
    shares[3] AS repriced_pct,
    shares[4] AS rejected_pct,
    nullif(concat_ws(
        ',',
        if(lost_pct > 5, 'lost', NULL),
        if(gained_pct > 25, 'gained', NULL),
        if(repriced_pct > 20, 'repriced', NULL),
        if(rejected_pct > 25, 'rejected', NULL)
    ), '') AS findings,
    coalesce(if(findings IS NULL, new_rows, old_rows), 0) AS raw_rows
FROM impact
