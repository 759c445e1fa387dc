SELECT
    vendorid AS vendor_id,
    strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month,
    count(*) AS refunds,
    count(*) FILTER (paired) AS matched_refunds,
    sum(if(paired, -amount, 0))::DECIMAL(20, 2) AS matched_amount,
    sum(if(paired, 0, -amount))::DECIMAL(20, 2) AS unmatched_amount
FROM (
    SELECT
        *,
        count(*) FILTER (amount < 0) OVER (ride ROWS UNBOUNDED PRECEDING)
            <= count(*) FILTER (amount > 0) OVER ride AS paired
    FROM (SELECT *, total_amount::VARCHAR::DECIMAL(18, 2) AS amount FROM loaded)
    WHERE tpep_pickup_datetime IS NOT NULL
    WINDOW ride AS (PARTITION BY
        vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, abs(amount)
    )
)
WHERE amount < 0
GROUP BY ALL
