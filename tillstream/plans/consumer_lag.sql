-- The unread records of every group on every partition of its topics.
WITH records AS (
    SELECT topic, partition_no, offset_no, appended_at, msg_value FROM text_messages
    UNION
    SELECT 'raw_sale_events_topic', partition_no, offset_no, appended_at, msg_value FROM sale_frames
    UNION
    SELECT 'store_revenue_output', partition_no, offset_no, appended_at, msg_value FROM revenue_messages
),
positions AS (
    SELECT group_id, topic, partition_no, next_offset
    FROM offset_commits
    QUALIFY row_number() OVER (
        PARTITION BY group_id, topic, partition_no ORDER BY committed_at DESC, commit_id DESC
    ) = 1
)
SELECT group_id, topic, partition_no, next_offset, max(offset_no) + 1 AS end_offset,
       count(*) FILTER (next_offset IS NULL OR offset_no >= next_offset) AS unread_count,
       min(timezone('UTC', appended_at)) FILTER (next_offset IS NULL OR offset_no >= next_offset) AS oldest_unread_at
FROM records
JOIN (SELECT DISTINCT group_id, topic FROM offset_commits) USING (topic)
LEFT JOIN positions USING (group_id, topic, partition_no)
GROUP BY ALL
