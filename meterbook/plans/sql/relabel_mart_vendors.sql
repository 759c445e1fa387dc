SELECT
    vendor_id,
    year_month,
    monthly.vendor_name AS old_name,
    label AS vendor_name,
    label IS DISTINCT FROM monthly.vendor_name AS changed,
    total_trips
FROM monthly
LEFT JOIN (
    SELECT code, label
    FROM listed_labels
    WHERE file_name = 'vendor_info.csv'
    QUALIFY line_no = max(line_no) OVER (PARTITION BY code)
) ON code = vendor_id
