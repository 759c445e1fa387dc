SELECT year_month, url, http_status, coalesce(http_status = 200, false) AS available
FROM (
    SELECT *, 'https://open-trips.example/monthly/' || year_month || '.parquet' AS url
    FROM calendar
)
LEFT JOIN source_files USING (url)
