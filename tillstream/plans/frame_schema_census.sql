-- Records per day and the schema id in their header.
WITH headers AS (
    SELECT timezone('UTC', appended_at)::DATE AS log_date, octet_length(msg_value) - 5 AS body_bytes,
           CASE WHEN octet_length(msg_value) >= 5 AND hex(msg_value[1:1]) = '00'
                THEN try_cast('0x' || hex(msg_value[2:5]) AS BIGINT) END AS schema_id
    FROM sale_frames
)
SELECT log_date, schema_id, subject, version_no, count(*) AS record_count,
       sum(if(schema_id IS NULL, 0, body_bytes))::BIGINT AS body_bytes
FROM headers LEFT JOIN schema_registry USING (schema_id)
GROUP BY ALL
