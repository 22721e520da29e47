SELECT batch_start, sum(records)::BIGINT AS records, sum(notifications)::BIGINT AS notifications,
       max(records) AS peak_partition_records
FROM (
    SELECT time_bucket(INTERVAL 2 SECOND, arrived_at) AS batch_start, topic_name, partition_id,
           count(*) AS records, count(*) FILTER (is_notification) AS notifications
    FROM typed
    GROUP BY ALL
)
GROUP BY ALL
