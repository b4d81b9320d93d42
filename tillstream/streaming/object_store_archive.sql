-- What the archive holds per day and partition.
SELECT timezone('UTC', appended_at)::DATE AS archive_date, partition_no, count(*) AS record_count,
       min(offset_no) AS first_offset, max(offset_no) AS last_offset,
       coalesce(sum(len(items)), 0)::BIGINT AS item_count
FROM (SELECT DISTINCT ON (partition_no, offset_no) * FROM purchase_events)
GROUP BY ALL
