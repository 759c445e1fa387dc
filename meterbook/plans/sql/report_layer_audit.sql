SELECT 'raw' AS layer_table, count(*) AS record_count, 'Dirty raw source data' AS description
FROM raw_trips
UNION ALL
SELECT 'staging', count(*), 'Cleaned (Non-negative & valid date clock)' FROM staged
