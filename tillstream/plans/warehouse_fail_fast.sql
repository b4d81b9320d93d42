-- How far each partition can be loaded before its first bad record.
WITH records AS (
    SELECT DISTINCT *,
           CASE WHEN msg_key IS NOT NULL AND try(decode(msg_key)) IS NULL THEN 'key'
                WHEN msg_value IS NOT NULL AND try(decode(msg_value)) IS NULL THEN 'value' END AS stage
    FROM text_messages
    WHERE topic IN ('poc_raw_sale_events', 'poc_malformed_sale_events', 'poc_rejected_sale_events')
),
halted AS (
    SELECT *, min(offset_no) FILTER (stage IS NOT NULL) OVER (PARTITION BY topic, partition_no) AS failed_offset
    FROM records
)
SELECT topic, partition_no, if(failed_offset IS NULL, 'complete', 'failed') AS status, failed_offset,
       count(*) FILTER (failed_offset IS NULL OR offset_no < failed_offset) AS loaded_count,
       count(*) FILTER (offset_no >= failed_offset) AS pending_count
FROM halted
GROUP BY topic, partition_no, failed_offset
