SELECT
    file_name,
    coalesce(delivered, 0) AS total_rows,
    coalesce(held, 0) AS rows_deleted,
    total_rows AS rows_loaded,
    if(total_rows > 0, 100, NULL)::DECIMAL(4, 1) AS pct_loaded
FROM monthly_files
LEFT JOIN (SELECT file_name, count(*) AS delivered FROM source_trips GROUP BY ALL) USING (file_name)
LEFT JOIN (SELECT file_year, file_month, count(*) AS held FROM raw_trips GROUP BY ALL)
    USING (file_year, file_month)
