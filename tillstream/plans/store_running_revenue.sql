-- Revenue so far in the day, now and a week earlier.
WITH sales AS (
    SELECT *,
           CASE WHEN regexp_full_match("timestamp", '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND "timestamp" >= '0001'
                THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM purchase_events
),
booked AS (
    SELECT * FROM sales WHERE event_time IS NOT NULL AND store_id IS NOT NULL AND isfinite(total_amount)
),
minutes AS (
    SELECT store_id, event_time::DATE AS sale_date, date_trunc('minute', event_time) AS minute_start,
           sum(total_amount::DOUBLE) AS revenue
    FROM booked
    GROUP BY ALL
)
SELECT store_id, minute_start, revenue,
       sum(revenue) OVER (PARTITION BY store_id, sale_date ORDER BY minute_start) AS day_revenue,
       (SELECT coalesce(sum(earlier.revenue), 0) FROM minutes earlier
        WHERE earlier.store_id = m.store_id AND earlier.sale_date = m.sale_date - 7
          AND earlier.minute_start <= m.minute_start - INTERVAL 7 DAY) AS week_ago_revenue
FROM minutes m
