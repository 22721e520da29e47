SELECT topic_name, partition_id, record_offset, status
FROM rated
