-- Closed hours per store.
WITH sales AS (
    SELECT *,
           CASE WHEN regexp_full_match("timestamp", '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND "timestamp" >= '0001'
                THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM purchase_events
),
booked AS (
    SELECT * FROM sales WHERE event_time IS NOT NULL AND store_id IS NOT NULL AND isfinite(total_amount)
)
SELECT store_id, date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end, count(*) AS sale_count,
       sum(total_amount::DOUBLE) AS revenue, sum(total_amount::DOUBLE) / count(*) AS average_sale
FROM booked
WHERE window_end <= (SELECT max(event_time) FROM booked) - INTERVAL 5 SECOND
GROUP BY ALL
