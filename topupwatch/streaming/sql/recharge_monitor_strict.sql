WITH marked AS (
    SELECT topic_name, partition_id, record_offset, status, success AS succeeded,
           min(time_bucket(INTERVAL 2 SECOND, arrived_at))
               FILTER (status NOT IN ('OK', 'SKIP')) OVER () AS halted_at,
           coalesce(arrived_at < halted_at, true) AS is_stored
    FROM rated
)
SELECT topic_name, partition_id, halted_at, max(record_offset) FILTER (is_stored) + 1 AS next_offset,
       count(*) FILTER (is_stored AND status = 'OK') AS total,
       count(*) FILTER (is_stored AND status = 'OK' AND succeeded = 1) AS success,
       count(*) FILTER (NOT is_stored) AS pending
FROM marked
GROUP BY ALL
