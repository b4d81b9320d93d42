-- Booked and settled revenue per store and day.
WITH sales AS (
    SELECT *,
           CASE WHEN regexp_full_match("timestamp", '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND "timestamp" >= '0001'
                THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM purchase_events
),
booked AS (
    SELECT * FROM sales WHERE event_time IS NOT NULL AND store_id IS NOT NULL AND isfinite(total_amount)
),
judged AS (
    SELECT *,
           if(transaction_id <> '',
              row_number() OVER (
                  PARTITION BY transaction_id ORDER BY appended_at DESC, partition_no DESC, offset_no DESC
              ),
              row_number() OVER (PARTITION BY partition_no, offset_no)) = 1 AS settled
    FROM booked
)
SELECT store_id, event_time::DATE AS sale_date, count(*) AS booked_count,
       sum(total_amount::DOUBLE) AS booked_revenue, count(*) FILTER (settled) AS settled_count,
       coalesce(sum(total_amount::DOUBLE) FILTER (settled), 0) AS settled_revenue
FROM judged
GROUP BY ALL
