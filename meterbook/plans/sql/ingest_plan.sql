SELECT
    * EXCLUDE (force_reprocess),
    CASE
        WHEN NOT available THEN 'unavailable'
        WHEN force_reprocess OR NOT landed THEN 'fetch'
        WHEN loaded THEN 'skip'
        ELSE 'reuse'
    END AS action
FROM (
    SELECT
        run_id,
        year_month,
        force_reprocess,
        EXISTS (FROM source_files WHERE http_status = 200 AND suffix(url, '/' || source_name))
            AS available,
        EXISTS (FROM landed_files WHERE suffix(path, '/' || landed_name)) AS landed,
        EXISTS (FROM raw_trips r WHERE r.file_year = q.file_year AND r.file_month = q.file_month)
            AS loaded
    FROM requested q
)
