SELECT topic_name, partition_id, record_offset, request_id, day, hour, minute, province_code,
       success, money::DOUBLE AS money, cost_ms
FROM facts
