-- Each buyer's totals over the latest record of every transaction.
WITH sales AS (
    SELECT *,
           CASE WHEN regexp_full_match("timestamp", '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND "timestamp" >= '0001'
                THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM purchase_events
),
kept AS (
    SELECT * FROM sales
    WHERE transaction_id <> ''
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY appended_at DESC, partition_no DESC, offset_no DESC
    ) = 1
)
SELECT user_id, count(*) AS transaction_count,
       coalesce(sum(total_amount::DOUBLE) FILTER (isfinite(total_amount)), 0) AS spend,
       max(event_time) AS last_sale,
       first(store_id ORDER BY visits DESC, store_id) FILTER (store_id IS NOT NULL) AS usual_store
FROM (SELECT *, count(*) OVER (PARTITION BY user_id, store_id) AS visits FROM kept)
WHERE user_id IS NOT NULL
GROUP BY user_id
