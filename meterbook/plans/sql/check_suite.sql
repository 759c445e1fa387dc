SELECT
    table_name,
    result[1] AS check_name,
    result[2] AS column_name,
    result[3] AS violations,
    result[3] = 0 AS passed
FROM check_counts
