WITH delivered AS (
    SELECT group_id, topic_name, partition_id, record_offset, count(DISTINCT commit_id) AS deliveries
    FROM recharge_log JOIN offset_commits USING (topic_name, partition_id)
    WHERE from_offset <= record_offset AND record_offset < until_offset
    GROUP BY ALL
),
due AS (
    SELECT topic_name, partition_id, record_offset, day, money AS fee,
           unnest((SELECT list(DISTINCT group_id) FROM offset_commits)) AS group_id
    FROM facts
)
SELECT group_id, day, count(*) AS total, sum(fee)::DOUBLE AS money,
       coalesce(sum(deliveries), 0)::BIGINT AS counted_total,
       coalesce(sum(deliveries * fee), 0)::DOUBLE AS counted_money,
       count(*) - count(deliveries) AS missed, count(*) FILTER (deliveries > 1) AS repeated
FROM due LEFT JOIN delivered USING (group_id, topic_name, partition_id, record_offset)
GROUP BY ALL
