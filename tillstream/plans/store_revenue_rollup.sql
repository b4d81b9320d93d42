-- Revenue at all four levels of store and day.
WITH sales AS (
    SELECT *,
           CASE WHEN regexp_full_match("timestamp", '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND "timestamp" >= '0001'
                THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM purchase_events
),
booked AS (
    SELECT * FROM sales WHERE event_time IS NOT NULL AND store_id IS NOT NULL AND isfinite(total_amount)
)
SELECT ['store_day', 'store', 'day', 'all'][grouping(store_id, sale_date) + 1] AS level, store_id, sale_date,
       count(*) AS sale_count, sum(total_amount::DOUBLE) AS revenue
FROM (SELECT *, event_time::DATE AS sale_date FROM booked)
GROUP BY CUBE (store_id, sale_date)
HAVING count(*) > 0
