-- Basket lines per item and day.
WITH sales AS (
    SELECT *,
           CASE WHEN regexp_full_match("timestamp", '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND "timestamp" >= '0001'
                THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS event_time
    FROM purchase_events
)
SELECT event_time::DATE AS sale_date, line.item_id AS item_id, count(*) AS line_count,
       sum(line.quantity)::BIGINT AS units, sum(line.price::DOUBLE * line.quantity) AS revenue,
       count(DISTINCT store_id) AS store_count
FROM (SELECT event_time, store_id, unnest(items) AS line FROM sales WHERE event_time IS NOT NULL)
WHERE line.item_id IS NOT NULL AND isfinite(line.price) AND line.quantity IS NOT NULL
GROUP BY ALL
