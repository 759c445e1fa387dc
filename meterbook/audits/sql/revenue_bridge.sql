WITH different AS (
    SELECT
        * EXCLUDE (loaded_at, file_year, file_month),
        total_amount::VARCHAR::DECIMAL(18, 2) AS amount,
        count(*) FILTER (
            year(tpep_pickup_datetime) = file_year AND month(tpep_pickup_datetime) = file_month
        ) AS own_copies
    FROM loaded
    WHERE tpep_dropoff_datetime > tpep_pickup_datetime
        AND abs(12 * (year(tpep_pickup_datetime) - file_year) + month(tpep_pickup_datetime) - file_month) <= 1
        AND (total_amount < 0 OR total_amount >= 0 AND trip_distance >= 0)
    GROUP BY ALL
),
charges AS (
    SELECT
        *,
        count(*) FILTER (total_amount >= 0) OVER (ride ROWS UNBOUNDED PRECEDING)
            <= count(*) FILTER (total_amount < 0) OVER ride AS refunded
    FROM different
    WINDOW ride AS (PARTITION BY
        vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, abs(amount)
    )
    QUALIFY total_amount >= 0
)
SELECT
    vendorid AS vendor_id,
    strftime(tpep_pickup_datetime, '%Y-%m') AS year_month,
    sum(amount * own_copies)::DECIMAL(20, 2) AS mart_revenue,
    sum(if(own_copies > 1, amount * (own_copies - 1), 0))::DECIMAL(20, 2) AS repeated_amount,
    sum(if(own_copies = 0, amount, 0))::DECIMAL(20, 2) AS misfiled_amount,
    sum(if(refunded, amount, 0))::DECIMAL(20, 2) AS refunded_amount,
    sum(if(refunded, 0, amount))::DECIMAL(20, 2) AS net_revenue
FROM charges
GROUP BY ALL
