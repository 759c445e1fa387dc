SELECT
    pickup_location_id,
    pickup_date,
    count(*) AS total_trips,
    sum(total_amount)::DECIMAL(20, 2) AS total_revenue,
    CASE
        WHEN count(*) OVER same_key = 2 THEN 'replaced'
        WHEN edition = 'offered' THEN 'inserted'
        ELSE 'kept'
    END AS row_origin
FROM valid
WHERE edition IN ('loaded', 'offered')
GROUP BY edition, pickup_location_id, pickup_date
WINDOW same_key AS (PARTITION BY pickup_location_id, pickup_date)
QUALIFY edition = max(edition) OVER same_key
