-- The windows of one backlog that all partitions have passed, except those idle for over five seconds.
WITH sales AS (
    SELECT *,
           CASE WHEN regexp_full_match("timestamp", '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND "timestamp" >= '0001'
                THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM purchase_events
    WHERE event_time IS NOT NULL
),
active_partitions AS (
    SELECT max(event_time) AS newest
    FROM sales
    GROUP BY partition_no
    HAVING epoch_us(max(appended_at)) >= (SELECT epoch_us(max(appended_at)) FROM sales) - 5000000
)
SELECT store_id, date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end,
       sum(total_amount::DOUBLE)::FLOAT AS total_revenue
FROM sales
WHERE window_end <= (SELECT min(newest) FROM active_partitions) - INTERVAL 5 SECOND
GROUP BY ALL
