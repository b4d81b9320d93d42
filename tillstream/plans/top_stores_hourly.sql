-- The ten best stores of every hour.
WITH sales AS (
    SELECT *,
           CASE WHEN regexp_full_match("timestamp", '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND "timestamp" >= '0001'
                THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM purchase_events
),
booked AS (
    SELECT * FROM sales WHERE event_time IS NOT NULL AND store_id IS NOT NULL AND isfinite(total_amount)
),
hours AS (
    SELECT date_trunc('hour', event_time) AS hour_start, store_id, sum(total_amount::DOUBLE) AS revenue
    FROM booked
    GROUP BY ALL
)
SELECT hour_start, row_number() OVER (PARTITION BY hour_start ORDER BY revenue DESC, store_id)::INT AS place,
       store_id, revenue
FROM hours
QUALIFY place <= 10
