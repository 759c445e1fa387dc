WITH days AS (SELECT pickup_date AS day, count(*) AS trips FROM trips GROUP BY ALL)
SELECT
    *,
    CASE
        WHEN baseline IS NULL THEN 'unknown'
        WHEN 2 * total_trips < baseline THEN 'low'
        WHEN 2 * total_trips > 3 * baseline THEN 'high'
        ELSE 'normal'
    END AS verdict
FROM (
    SELECT
        pickup_date,
        coalesce((SELECT trips FROM days WHERE day = pickup_date), 0) AS total_trips,
        (
            SELECT if(count(*) >= 4, median(trips), NULL)::DECIMAL(20, 1)
            FROM days
            WHERE pickup_date - day IN (7, 14, 21, 28, 35, 42, 49, 56)
        ) AS baseline
    FROM (
        SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS pickup_date
        FROM days
    )
)
