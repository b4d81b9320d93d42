-- The closed shopping trips of every buyer.
WITH sales AS (
    SELECT *,
           CASE WHEN regexp_full_match("timestamp", '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND "timestamp" >= '0001'
                THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM purchase_events
),
marked AS (
    SELECT user_id, event_time, total_amount,
           event_time > lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) + INTERVAL 30 MINUTE AS opens
    FROM sales
    WHERE event_time IS NOT NULL AND user_id IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_time) AS trip FROM marked
)
SELECT user_id, min(event_time) AS first_sale, max(event_time) AS last_sale, count(*) AS sale_count,
       coalesce(sum(total_amount::DOUBLE) FILTER (isfinite(total_amount)), 0) AS spend
FROM numbered
GROUP BY user_id, trip
HAVING last_sale + INTERVAL 30 MINUTE <= (SELECT max(event_time) FROM marked) - INTERVAL 5 SECOND
