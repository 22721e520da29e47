SELECT topic_name, partition_id,
       CASE WHEN min(arrived_at) < '2024-02-29'
             AND partition_id < max(partition_id) OVER (PARTITION BY topic_name) THEN 1
            ELSE 2 END AS first_run,
       min(record_offset) AS first_offset, max(record_offset) + 1 AS next_offset,
       count(*) AS records, count(*) FILTER (status = 'OK') AS total,
       coalesce(sum(rated.money) FILTER (status = 'OK'), 0)::DOUBLE AS money
FROM rated
WHERE topic_name IN ('topup_app', 'topup_web', 'topup_shop')
GROUP BY topic_name, partition_id
