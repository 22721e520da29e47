WITH ends AS (
    SELECT topic_name, partition_id,
           max(record_offset) FILTER (arrived_at < TIMESTAMP '2024-02-29') AS last_of_first_run
    FROM recharge_log
    GROUP BY ALL
)
SELECT CASE WHEN record_offset <= last_of_first_run THEN 1 ELSE 2 END AS run_no,
       topic_name, partition_id, min(record_offset) AS first_offset,
       max(record_offset) + 1 AS next_offset, count(*) AS records,
       count(*) FILTER (status = 'OK') AS total,
       coalesce(sum(money) FILTER (status = 'OK'), 0)::DOUBLE AS money
FROM rated JOIN ends USING (topic_name, partition_id)
GROUP BY ALL
