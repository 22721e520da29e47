SELECT strftime(arrived_at, '%Y%m%d') AS arrival_day, topic_name, partition_id, count(*) AS records,
       min(record_offset) AS first_offset, max(record_offset) AS last_offset,
       count(*) - count(payload) AS null_payloads,
       coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes
FROM recharge_log
GROUP BY ALL
