WITH days AS (SELECT DISTINCT pickup_date AS day FROM trips),
levels AS (
    SELECT moment, sum(sum(change)) OVER (ORDER BY moment)::BIGINT AS level
    FROM (
        SELECT pickup_datetime AS moment, 1 AS change FROM trips
        UNION ALL SELECT dropoff_datetime, -1 FROM trips
        UNION ALL SELECT day::TIMESTAMP, 0 FROM days
    )
    GROUP BY moment
)
SELECT
    day AS pickup_date,
    max(level) AS peak_trips,
    first(moment ORDER BY level DESC, moment) AS peak_at,
    (SELECT count(*) FROM trips WHERE pickup_datetime < day AND dropoff_datetime > day)
        AS carried_over
FROM days JOIN levels ON moment::DATE = day
GROUP BY day
