-- The gaps of more than an hour between a store's arrivals, or after its last.
WITH neighbours AS (
    SELECT store_id, appended_at AS silent_from,
           lead(appended_at) OVER (PARTITION BY store_id ORDER BY appended_at) AS resumed_at,
           epoch_us(coalesce(resumed_at, (SELECT max(appended_at) FROM purchase_events)))
               - epoch_us(appended_at) AS micros
    FROM (SELECT DISTINCT store_id, appended_at FROM purchase_events WHERE store_id IS NOT NULL)
)
SELECT store_id, timezone('UTC', silent_from) AS silent_from, timezone('UTC', resumed_at) AS resumed_at,
       micros // 1000000 AS silent_seconds
FROM neighbours
WHERE micros > 3600000000
