-- The checkable records whose total is not the sum of their items.
SELECT DISTINCT partition_no, offset_no, transaction_id, store_id, total_amount,
       list_sum([line.price::DOUBLE * line.quantity FOR line IN items]) AS items_total,
       total_amount::DOUBLE - items_total AS difference
FROM purchase_events
WHERE isfinite(total_amount)
  AND len([1 FOR line IN items IF isfinite(line.price) AND line.quantity IS NOT NULL]) = len(items)
  AND abs(difference) > 0.005
