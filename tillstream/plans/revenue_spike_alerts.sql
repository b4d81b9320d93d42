-- The minutes more than three standard deviations above the store's previous sixty.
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
    SELECT store_id, date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end,
           sum(total_amount::DOUBLE) AS revenue
    FROM booked
    GROUP BY ALL
)
SELECT *, avg(revenue) OVER recent AS baseline,
       avg(revenue) OVER recent + 3 * stddev_samp(revenue) OVER recent AS threshold
FROM minutes
WINDOW recent AS (PARTITION BY store_id ORDER BY window_end ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent >= 10 AND revenue > threshold
