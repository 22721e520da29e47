SELECT topic_name, partition_id, coalesce(next_offset, -2) AS start_offset,
       min(record_offset) FILTER (next_offset IS NULL OR record_offset >= next_offset) AS first_offset,
       CASE WHEN next_offset IS NULL THEN 'earliest'
            WHEN count(record_offset) = 0 THEN 'no_partition'
            WHEN next_offset < min(record_offset) THEN 'before_log'
            WHEN next_offset > max(record_offset) + 1 THEN 'past_log'
            ELSE 'resume' END AS state
FROM recharge_log
FULL JOIN (FROM streaming_offset WHERE group_id = 'monitor') USING (topic_name, partition_id)
WHERE next_offset IS NOT NULL OR topic_name IN ('topup_app', 'topup_web')
GROUP BY topic_name, partition_id, next_offset
