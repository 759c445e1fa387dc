SELECT
    year_month,
    vendor_id,
    if(year_month IN (SELECT printf('%04d-%02d', file_year, file_month) FROM offered), 2, 1) AS issue,
    total_trips,
    total_revenue::DECIMAL(20, 2) AS total_revenue
FROM monthly_marts
WHERE edition = 'reloaded'
