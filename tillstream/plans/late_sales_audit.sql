-- The records whose minute had closed in their partition when they arrived.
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
SELECT partition_no, offset_no, store_id, window_end, total_amount,
       date_diff('second', window_end, newest_before) - 5 AS seconds_late
FROM ordered
WHERE window_end <= newest_before - INTERVAL 5 SECOND
