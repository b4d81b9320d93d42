-- The records and revenue that each allowed delay would lose.
WITH sales AS (
    SELECT *,
           CASE WHEN regexp_full_match("timestamp", '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND "timestamp" >= '0001'
                THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM (SELECT DISTINCT ON (partition_no, offset_no) * FROM purchase_events)
),
ordered AS (
    SELECT *,
           date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end,
           max(event_time) OVER (
               PARTITION BY partition_no ORDER BY offset_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS newest_before
    FROM sales
    WHERE event_time IS NOT NULL
)
SELECT delay_seconds, count(offset_no) AS late_count,
       count(offset_no) / nullif((SELECT count(*) FROM ordered), 0) AS late_share,
       coalesce(sum(total_amount::DOUBLE) FILTER (isfinite(total_amount)), 0) AS late_revenue
FROM (VALUES (0), (5), (30), (60), (300), (3600)) delays (delay_seconds)
LEFT JOIN ordered ON date_diff('second', window_end, newest_before) >= delay_seconds
GROUP BY delay_seconds
