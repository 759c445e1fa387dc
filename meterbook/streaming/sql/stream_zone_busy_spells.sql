SELECT
    pickup_location_id,
    min(pickup_datetime) AS spell_start,
    max(pickup_datetime) AS spell_end,
    count(*) AS total_trips,
    sum(total_amount)::DECIMAL(20, 2) AS total_revenue
FROM (
    SELECT
        *,
        count(*) FILTER (pickup_datetime > previous + INTERVAL 30 MINUTE)
            OVER (PARTITION BY pickup_location_id ORDER BY pickup_datetime) AS spell
    FROM (
        SELECT
            *,
            lag(pickup_datetime) OVER (PARTITION BY pickup_location_id ORDER BY pickup_datetime)
                AS previous
        FROM trips
        WHERE pickup_location_id IS NOT NULL
    )
)
GROUP BY pickup_location_id, spell
