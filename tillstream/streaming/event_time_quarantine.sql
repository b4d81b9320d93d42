-- The records whose event time is missing, unreadable or ahead of the log.
WITH sales AS (
    SELECT *,
           CASE WHEN regexp_full_match("timestamp", '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND "timestamp" >= '0001'
                THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM (SELECT DISTINCT ON (partition_no, offset_no) * FROM purchase_events)
)
SELECT partition_no, offset_no, transaction_id, store_id, "timestamp",
       CASE WHEN "timestamp" IS NULL THEN 'missing'
            WHEN event_time IS NULL THEN 'unreadable'
            WHEN event_time > timezone('UTC', appended_at) + INTERVAL 5 SECOND THEN 'ahead' END AS reason
FROM sales
WHERE reason IS NOT NULL
