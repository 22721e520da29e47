SELECT request_id, notified_at, result_code, province_code, money::DOUBLE AS money,
       count(*) OVER o AS notifications, min(success) OVER o < max(success) OVER o AS conflicting
FROM facts
WINDOW o AS (PARTITION BY request_id)
QUALIFY row_number() OVER (
    PARTITION BY request_id
    ORDER BY notified_at DESC, arrived_at DESC, topic_name DESC, partition_id DESC, record_offset DESC
) = 1
