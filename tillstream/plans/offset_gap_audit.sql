-- The runs of missing and of repeated offsets.
WITH deliveries AS (
    SELECT partition_no, offset_no, count(*) AS copies,
           lag(offset_no) OVER (PARTITION BY partition_no ORDER BY offset_no) AS previous
    FROM purchase_events
    GROUP BY partition_no, offset_no
),
repeats AS (
    SELECT *, offset_no - row_number() OVER (PARTITION BY partition_no ORDER BY offset_no) AS run
    FROM deliveries
    WHERE copies > 1
)
SELECT partition_no, previous + 1 AS first_offset, offset_no - 1 AS last_offset, 'missing' AS kind,
       offset_no - previous - 1 AS row_count
FROM deliveries
WHERE offset_no > previous + 1
UNION ALL
SELECT partition_no, min(offset_no), max(offset_no), 'repeated', sum(copies - 1)::BIGINT
FROM repeats
GROUP BY partition_no, run
