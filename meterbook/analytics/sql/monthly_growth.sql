WITH months AS (
    SELECT
        vendor_id,
        year_month,
        (year_month || '-01')::DATE AS first_day,
        (total_revenue * 100)::BIGINT AS cents
    FROM monthly
)
SELECT
    m.vendor_id,
    m.year_month,
    (m.cents * 0.01)::DECIMAL(20, 2) AS total_revenue,
    (round(10000 * (m.cents - a.cents) / nullif(a.cents, 0))::BIGINT * 0.01)::DECIMAL(20, 2)
        AS month_growth,
    (round(10000 * (m.cents - b.cents) / nullif(b.cents, 0))::BIGINT * 0.01)::DECIMAL(20, 2)
        AS year_growth,
    (sum(m.cents) OVER (PARTITION BY m.vendor_id, year(m.first_day) ORDER BY m.first_day)::BIGINT
        * 0.01)::DECIMAL(20, 2) AS year_to_date
FROM months m
LEFT JOIN months a
    ON a.vendor_id IS NOT DISTINCT FROM m.vendor_id AND a.first_day = m.first_day - INTERVAL 1 MONTH
LEFT JOIN months b
    ON b.vendor_id IS NOT DISTINCT FROM m.vendor_id AND b.first_day = m.first_day - INTERVAL 1 YEAR
