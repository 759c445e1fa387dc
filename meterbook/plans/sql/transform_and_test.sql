SELECT
    table_name,
    row_count,
    count(result)::INT AS checks_run,
    (count(*) FILTER (result[3] > 0))::INT AS checks_failed
FROM (
    SELECT 'vendor_info' AS table_name, count(*) AS row_count FROM vendor_info
    UNION ALL SELECT 'payment_info', count(*) FROM payment_info
    UNION ALL SELECT 'ratecode_info', count(*) FROM ratecode_info
    UNION ALL SELECT 'staged', count(*) FROM staged
    UNION ALL SELECT 'daily', count(*) FROM daily
    UNION ALL SELECT 'monthly', count(*) FROM monthly
)
LEFT JOIN check_counts USING (table_name)
GROUP BY table_name, row_count
