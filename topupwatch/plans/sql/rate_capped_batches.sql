SELECT topic_name, partition_id, batch_no, min(record_offset) AS from_offset,
       max(record_offset) + 1 AS until_offset, count(*) AS records
FROM (
    SELECT topic_name, partition_id, record_offset,
           (row_number() OVER (PARTITION BY topic_name, partition_id ORDER BY record_offset) - 1)
               // 200 AS batch_no
    FROM recharge_log
    LEFT JOIN (FROM streaming_offset WHERE group_id = 'monitor') USING (topic_name, partition_id)
    WHERE next_offset IS NULL OR record_offset >= next_offset
)
GROUP BY ALL
