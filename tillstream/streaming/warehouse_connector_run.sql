-- Where each record of the three warehouse topics goes if they all arrive at once, and in which flush of 100.
WITH records AS (
    SELECT DISTINCT *,
           (msg_key IS NOT NULL AND try(decode(msg_key)) IS NULL)
               OR (msg_value IS NOT NULL AND try(decode(msg_value)) IS NULL) AS is_dead
    FROM text_messages
    WHERE topic IN ('poc_raw_sale_events', 'poc_malformed_sale_events', 'poc_rejected_sale_events')
),
numbered AS (
    SELECT *,
           (row_number() OVER (PARTITION BY topic, partition_no, is_dead ORDER BY offset_no) + 99) // 100 AS flush,
           count(*) OVER (PARTITION BY topic, partition_no, is_dead) AS loadable
    FROM records
)
SELECT topic, partition_no, offset_no,
       CASE WHEN is_dead THEN 'snowflake-sink-dlq'
            WHEN topic = 'poc_raw_sale_events' THEN 'KAFKA_POC_RAW_SALES'
            WHEN topic = 'poc_malformed_sale_events' THEN 'KAFKA_POC_RAW_SALES_MALFORMED'
            ELSE 'KAFKA_POC_RAW_SALES_REJECTED' END AS destination,
       octet_length(msg_value) AS value_bytes,
       if(is_dead, NULL, flush) AS flush_no,
       CASE WHEN is_dead THEN NULL WHEN 100 * flush <= loadable THEN 'count' ELSE 'time' END AS flushed_by
FROM numbered
