SELECT topic_name, partition_id, record_offset, arrived_at, status AS reason, payload
FROM rated
WHERE status NOT IN ('OK', 'SKIP')
