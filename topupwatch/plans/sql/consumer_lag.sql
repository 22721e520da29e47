SELECT group_id, topic_name, partition_id, next_offset, max(record_offset) + 1 AS end_offset,
       count(*) FILTER (record_offset >= next_offset) AS unread_records,
       min(arrived_at) FILTER (record_offset >= next_offset) AS oldest_unread_at
FROM streaming_offset LEFT JOIN recharge_log USING (topic_name, partition_id)
GROUP BY ALL
