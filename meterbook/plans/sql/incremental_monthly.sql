SELECT * EXCLUDE (edition)
FROM monthly_marts
WHERE edition = 'loaded'
    OR edition = 'reloaded' AND coalesce(year_month >= (SELECT max(year_month) FROM monthly), true)
QUALIFY edition = max(edition) OVER (PARTITION BY vendor_id, year_month)
