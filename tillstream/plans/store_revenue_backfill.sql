-- Revenue per store and minute over the whole history.
WITH sales AS (
    SELECT *,
           CASE WHEN regexp_full_match("timestamp", '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND "timestamp" >= '0001'
                THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM purchase_events
)
SELECT store_id, date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end,
       sum(total_amount::DOUBLE)::FLOAT AS total_revenue
FROM sales
WHERE event_time IS NOT NULL
GROUP BY ALL
