SELECT
    file_year,
    file_month,
    count(loaded_at) > 0 AS loaded,
    count(loaded_at) AS raw_rows,
    min(loaded_at) AS first_loaded_at,
    max(loaded_at) AS last_loaded_at
FROM raw_trips FULL JOIN calendar USING (file_year, file_month)
GROUP BY ALL
