-- The records with a null at any depth.
SELECT DISTINCT partition_no, offset_no,
       concat_ws(
           ',',
           if(user_id IS NULL, 'user_id', NULL),
           if(transaction_id IS NULL, 'transaction_id', NULL),
           if(store_id IS NULL, 'store_id', NULL),
           if("timestamp" IS NULL, 'timestamp', NULL),
           if(total_amount IS NULL, 'total_amount', NULL),
           if(items IS NULL, 'items', NULL),
           if(len([1 FOR i IN items IF i IS NULL]) > 0, 'items.element', NULL),
           if(len([1 FOR i IN items IF i IS NOT NULL AND i.item_id IS NULL]) > 0, 'items.item_id', NULL),
           if(len([1 FOR i IN items IF i IS NOT NULL AND i.price IS NULL]) > 0, 'items.price', NULL),
           if(len([1 FOR i IN items IF i IS NOT NULL AND i.quantity IS NULL]) > 0, 'items.quantity', NULL)
       ) AS violations
FROM purchase_events
WHERE violations <> ''
