-- The records of the three warehouse topics whose key and value are UTF-8.
WITH records AS (
    SELECT DISTINCT *,
           CASE WHEN msg_key IS NOT NULL AND try(decode(msg_key)) IS NULL THEN 'key'
                WHEN msg_value IS NOT NULL AND try(decode(msg_value)) IS NULL THEN 'value' END AS stage
    FROM text_messages
    WHERE topic IN ('poc_raw_sale_events', 'poc_malformed_sale_events', 'poc_rejected_sale_events')
)
SELECT CASE topic WHEN 'poc_raw_sale_events' THEN 'KAFKA_POC_RAW_SALES'
                  WHEN 'poc_malformed_sale_events' THEN 'KAFKA_POC_RAW_SALES_MALFORMED'
                  ELSE 'KAFKA_POC_RAW_SALES_REJECTED' END AS target_table,
       topic, partition_no, offset_no, timezone('UTC', appended_at) AS appended_at,
       try(decode(msg_key)) AS record_key, try(decode(msg_value)) AS record_content
FROM records
WHERE stage IS NULL
