-- Closed minutes of the distinct sales.
WITH sales AS (
    SELECT *,
           CASE WHEN regexp_full_match("timestamp", '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND "timestamp" >= '0001'
                THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM purchase_events
),
distinct_sales AS (
    SELECT DISTINCT user_id, transaction_id, store_id, event_time, total_amount, items FROM sales
)
SELECT store_id, date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end,
       count(*) AS sale_count, sum(total_amount::DOUBLE)::FLOAT AS total_revenue
FROM distinct_sales
WHERE window_end <= (SELECT max(event_time) FROM sales) - INTERVAL 5 SECOND
GROUP BY ALL
