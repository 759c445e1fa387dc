SELECT
    coalesce(mart.vendor_id, rebuilt.vendor_id) AS vendor_id,
    coalesce(mart.pickup_date, rebuilt.pickup_date) AS pickup_date,
    CASE
        WHEN mart.total_trips IS NULL THEN 'missing'
        WHEN rebuilt.total_trips IS NULL THEN 'orphan'
        ELSE 'different'
    END AS status,
    mart.total_trips AS mart_trips,
    mart.total_revenue::DECIMAL(20, 2) AS mart_revenue,
    rebuilt.total_trips AS true_trips,
    rebuilt.total_revenue::DECIMAL(20, 2) AS true_revenue
FROM updated_daily mart
FULL JOIN (FROM daily_marts WHERE edition = 'reloaded') rebuilt
    ON mart.vendor_id IS NOT DISTINCT FROM rebuilt.vendor_id
    AND mart.pickup_date = rebuilt.pickup_date
WHERE mart_trips IS DISTINCT FROM true_trips OR mart_revenue IS DISTINCT FROM true_revenue
