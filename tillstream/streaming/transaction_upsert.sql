-- The latest record of every transaction.
SELECT transaction_id, user_id, store_id, "timestamp", total_amount, items,
       count(*) OVER same_transaction AS record_count,
       min(timezone('UTC', appended_at)) OVER same_transaction AS first_appended_at,
       timezone('UTC', appended_at) AS last_appended_at
FROM (SELECT DISTINCT ON (partition_no, offset_no) * FROM purchase_events)
WHERE transaction_id <> ''
WINDOW same_transaction AS (PARTITION BY transaction_id)
QUALIFY row_number() OVER (same_transaction ORDER BY appended_at DESC, partition_no DESC, offset_no DESC) = 1
