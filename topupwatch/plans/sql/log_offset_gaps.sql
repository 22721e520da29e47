SELECT topic_name, partition_id, lag(record_offset) OVER w + 1 AS from_offset,
       record_offset AS until_offset, until_offset - from_offset AS missing,
       lag(arrived_at) OVER w AS arrived_before, arrived_at AS arrived_after
FROM recharge_log
WINDOW w AS (PARTITION BY topic_name, partition_id ORDER BY record_offset)
QUALIFY missing > 0
