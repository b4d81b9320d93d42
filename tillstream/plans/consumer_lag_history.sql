-- The end of the log, the lag and any rewind at every commit.
WITH records AS (
    SELECT topic, partition_no, offset_no, appended_at, msg_value FROM text_messages
    UNION
    SELECT 'raw_sale_events_topic', partition_no, offset_no, appended_at, msg_value FROM sale_frames
    UNION
    SELECT 'store_revenue_output', partition_no, offset_no, appended_at, msg_value FROM revenue_messages
),
commits AS (
    SELECT *,
           (SELECT max(offset_no) + 1 FROM records r
            WHERE r.topic = c.topic AND r.partition_no = c.partition_no AND r.appended_at <= c.committed_at
           ) AS end_offset,
           lag(next_offset) OVER (
               PARTITION BY group_id, topic, partition_no ORDER BY committed_at, commit_id
           ) AS previous_offset
    FROM offset_commits c
)
SELECT commit_id, end_offset,
       if(end_offset IS NULL, NULL, greatest(end_offset - next_offset, 0)) AS offset_lag,
       greatest(previous_offset - next_offset, 0) AS rewound_by
FROM commits
