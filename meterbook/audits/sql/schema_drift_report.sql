SELECT DISTINCT *, finding IN ('unknown', 'repeated') AS blocks_load
FROM (
    SELECT file_name, field_name, 'missing' AS finding
    FROM (SELECT DISTINCT file_name FROM headers) f, trip_fields e
    WHERE NOT EXISTS (FROM headers h WHERE h.file_name = f.file_name AND h.field_name = e.field_name)
    UNION ALL
    SELECT file_name, field_name, 'unknown' FROM headers ANTI JOIN trip_fields USING (field_name)
    UNION ALL
    SELECT file_name, field_name, 'repeated' FROM headers GROUP BY ALL HAVING count(*) > 1
    UNION ALL
    SELECT file_name, field_name, 'respelled'
    FROM headers JOIN trip_fields USING (field_name)
    WHERE column_name <> field_name
    UNION ALL
    SELECT file_name, field_name, 'retyped'
    FROM headers JOIN trip_fields USING (field_name)
    WHERE column_type <> field_type
)
