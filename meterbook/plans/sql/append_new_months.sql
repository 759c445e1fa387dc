SELECT
    file_year,
    file_month,
    count(*) FILTER (NOT is_new) AS rows_before,
    count(*) FILTER (is_new) AS rows_appended,
    count(*) AS rows_after,
    count(*) - count(trip_distance) AS null_distances
FROM (
    SELECT *, false AS is_new FROM loaded
    UNION ALL
    SELECT *, true FROM offered ANTI JOIN loaded USING (file_year, file_month)
)
GROUP BY ALL
