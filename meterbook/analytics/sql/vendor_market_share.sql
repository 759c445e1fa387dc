WITH days AS (
    SELECT pickup_date, sum(total_amount)::DECIMAL(20, 2) AS day_revenue FROM trips GROUP BY ALL
)
SELECT
    pickup_date,
    vendor_id,
    vendor_name,
    total_revenue::DECIMAL(20, 2) AS total_revenue,
    day_revenue,
    (round((own.total_revenue * 1000000)::BIGINT / nullif(day_revenue * 100, 0)::BIGINT)::BIGINT
        * 0.01)::DECIMAL(5, 2) AS revenue_share,
    (
        SELECT count(*) + 1
        FROM daily
        WHERE pickup_date = own.pickup_date AND total_revenue > own.total_revenue
    )::INT AS vendor_rank,
    (SELECT count(*) + 1 FROM days WHERE day_revenue > that.day_revenue)::INT AS day_rank
FROM daily own JOIN days that USING (pickup_date)
