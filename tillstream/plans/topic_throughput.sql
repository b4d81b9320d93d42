-- Volume per topic, partition and hour.
WITH records AS (
    SELECT topic, partition_no, offset_no, appended_at, msg_value FROM text_messages
    UNION
    SELECT 'raw_sale_events_topic', partition_no, offset_no, appended_at, msg_value FROM sale_frames
    UNION
    SELECT 'store_revenue_output', partition_no, offset_no, appended_at, msg_value FROM revenue_messages
),
hours AS (
    SELECT topic, partition_no, date_trunc('hour', timezone('UTC', appended_at)) AS hour_start,
           count(*) AS record_count, count(*) - count(msg_value) AS null_count,
           coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
           coalesce(max(octet_length(msg_value)), 0) AS max_value_bytes
    FROM records
    GROUP BY ALL
)
SELECT *, record_count / sum(record_count) OVER (PARTITION BY topic, hour_start) AS topic_share
FROM hours
