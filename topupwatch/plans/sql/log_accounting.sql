SELECT *, records / sum(records) OVER (PARTITION BY arrival_day, topic_name) AS share
FROM (
    SELECT strftime(arrived_at, '%Y%m%d') AS arrival_day, topic_name, status, count(*) AS records,
           coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes
    FROM rated
    GROUP BY ALL
)
