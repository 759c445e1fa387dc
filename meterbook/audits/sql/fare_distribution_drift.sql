WITH pairs AS (
    SELECT
        vendor_id,
        year_month,
        lag(year_month) OVER earlier AS previous_month,
        total_trips,
        lag(total_trips) OVER earlier AS previous_trips
    FROM monthly
    WINDOW earlier AS (PARTITION BY vendor_id ORDER BY year_month)
    QUALIFY previous_month IS NOT NULL
)
SELECT * EXCLUDE (distance), max(distance) AS drift
FROM (
    SELECT
        p.*,
        abs(
            count(*) FILTER (t.year_month = p.year_month) OVER up_to / total_trips
            - count(*) FILTER (t.year_month = previous_month) OVER up_to / previous_trips
        ) AS distance
    FROM pairs p
    JOIN trips t ON t.vendor_id IS NOT DISTINCT FROM p.vendor_id
        AND t.year_month IN (p.year_month, previous_month)
    WINDOW up_to AS (PARTITION BY p.vendor_id, p.year_month ORDER BY total_amount)
)
GROUP BY ALL
