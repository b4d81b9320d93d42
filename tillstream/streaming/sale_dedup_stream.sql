-- The distinct sales that have an event time.
WITH sales AS (
    SELECT *,
           CASE WHEN regexp_full_match("timestamp", '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND "timestamp" >= '0001'
                THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM purchase_events
)
SELECT DISTINCT user_id, transaction_id, store_id, "timestamp", total_amount, items
FROM sales
WHERE event_time IS NOT NULL
