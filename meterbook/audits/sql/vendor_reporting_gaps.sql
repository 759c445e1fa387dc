SELECT
    vendor_id,
    vendor_name,
    gap_start,
    gap_end,
    (gap_end - gap_start + 1)::INT AS gap_days,
    (SELECT count(vendor_id) FROM trips WHERE pickup_date BETWEEN gap_start AND gap_end)
        AS other_trips
FROM (
    SELECT
        vendor_id,
        vendor_name,
        pickup_date + 1 AS gap_start,
        lead(pickup_date) OVER (PARTITION BY vendor_id ORDER BY pickup_date) - 1 AS gap_end
    FROM daily
    WHERE vendor_id IS NOT NULL
)
WHERE gap_start <= gap_end
