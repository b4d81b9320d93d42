-- Closed five-minute windows per store, one ending at every minute.
WITH sales AS (
    SELECT *,
           CASE WHEN regexp_full_match("timestamp", '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND "timestamp" >= '0001'
                THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM purchase_events
),
booked AS (
    SELECT * FROM sales WHERE event_time IS NOT NULL AND store_id IS NOT NULL AND isfinite(total_amount)
),
placed AS (
    SELECT *, date_trunc('minute', event_time) + to_minutes(unnest([1, 2, 3, 4, 5])) AS window_end FROM booked
)
SELECT store_id, window_end, count(*) AS sale_count, sum(total_amount::DOUBLE) AS revenue
FROM placed
WHERE window_end <= (SELECT max(event_time) FROM booked) - INTERVAL 5 SECOND
GROUP BY ALL
