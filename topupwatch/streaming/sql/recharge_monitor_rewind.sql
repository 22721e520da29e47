WITH stored AS (
    SELECT topic_name, partition_id, next_offset AS start_offset
    FROM streaming_offset WHERE group_id = 'monitor'
), rewound AS (
    SELECT topic_name, partition_id, max(record_offset) + 1 AS next_offset,
           coalesce(min(record_offset) FILTER (arrived_at >= '2024-02-29'), next_offset) AS rewound_offset
    FROM recharge_log GROUP BY topic_name, partition_id
), runs AS (
    SELECT *, coalesce(record_offset >= start_offset, true) AS in_first,
           record_offset >= rewound_offset AS in_second
    FROM rated JOIN rewound USING (topic_name, partition_id)
         LEFT JOIN stored USING (topic_name, partition_id)
)
SELECT topic_name, partition_id, start_offset, rewound_offset, next_offset,
       count(*) FILTER (in_first AND in_second) AS reread,
       count(*) FILTER (in_second AND NOT in_first) AS recovered,
       count(*) FILTER (status = 'OK' AND (in_first OR in_second)) AS total,
       coalesce(sum(runs.money) FILTER (status = 'OK' AND (in_first OR in_second)), 0)::DOUBLE AS money
FROM runs
GROUP BY ALL
