WITH covered AS (
    SELECT topic_name, partition_id, record_offset, min(committed_at) AS committed_at
    FROM recharge_log JOIN offset_commits USING (topic_name, partition_id)
    WHERE group_id = 'monitor' AND from_offset <= record_offset AND record_offset < until_offset
    GROUP BY ALL
),
delays AS (
    SELECT topic_name, arrived_at,
           floor((epoch_us(committed_at) - epoch_us(arrived_at)) / 1000)::BIGINT AS delay_ms
    FROM recharge_log LEFT JOIN covered USING (topic_name, partition_id, record_offset)
)
SELECT topic_name, date_trunc('hour', arrived_at) AS arrival_hour, count(*) AS records,
       count(*) - count(delay_ms) AS uncommitted, avg(delay_ms) AS mean_delay_ms,
       max(delay_ms) AS max_delay_ms
FROM delays
GROUP BY ALL
