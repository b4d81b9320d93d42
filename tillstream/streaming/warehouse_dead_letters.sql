-- The records of the three warehouse topics whose key or value is not UTF-8.
WITH records AS (
    SELECT DISTINCT *,
           CASE WHEN msg_key IS NOT NULL AND try(decode(msg_key)) IS NULL THEN 'key'
                WHEN msg_value IS NOT NULL AND try(decode(msg_value)) IS NULL THEN 'value' END AS stage
    FROM text_messages
    WHERE topic IN ('poc_raw_sale_events', 'poc_malformed_sale_events', 'poc_rejected_sale_events')
)
SELECT topic, partition_no, offset_no, stage, hex(msg_key) AS key_hex, hex(msg_value) AS value_hex,
       'the record''s ' || stage || ' is not valid UTF-8' AS error_message
FROM records
WHERE stage IS NOT NULL
