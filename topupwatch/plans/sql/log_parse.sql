SELECT topic_name, partition_id, record_offset, is_object, service_name, result_code, request_id,
       receive_time, province_code, fee::DOUBLE AS fee
FROM typed
