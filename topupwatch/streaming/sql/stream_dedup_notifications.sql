SELECT day, hour, count(*) FILTER (is_kept) AS total,
       (sum(success) FILTER (is_kept))::BIGINT AS success,
       (sum(money) FILTER (is_kept))::DOUBLE AS money, count(*) FILTER (NOT is_kept) AS dropped
FROM (
    SELECT day, hour, success, money,
           row_number() OVER (PARTITION BY request_id, receive_time, result_code
                              ORDER BY arrived_at, topic_name, partition_id, record_offset) = 1 AS is_kept
    FROM facts
)
GROUP BY ALL
