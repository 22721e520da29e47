SELECT day, topic_name, partition_id, min(record_offset) AS from_offset,
       max(record_offset) + 1 AS until_offset, count(*) AS total
FROM facts
GROUP BY ALL
