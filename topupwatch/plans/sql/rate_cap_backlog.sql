WITH intervals AS (
    SELECT topic_name, partition_id, floor(epoch_us(arrived_at) / 2e6)::BIGINT AS slot,
           count(*) AS records
    FROM recharge_log
    GROUP BY ALL
),
surpluses AS (
    SELECT *, sum(records) OVER (PARTITION BY topic_name, partition_id ORDER BY slot)
              - 200 * slot AS surplus
    FROM intervals
),
queues AS (
    SELECT *, surplus - min(surplus - records)
                        OVER (PARTITION BY topic_name, partition_id ORDER BY slot) AS waiting
    FROM surpluses
)
SELECT topic_name, partition_id, strftime(make_timestamp(slot * 2000000), '%Y%m%d') AS arrival_day,
       sum(q.records)::BIGINT AS records, max(q.records) AS peak_arrivals,
       max(waiting)::BIGINT AS peak_waiting,
       sum(least(q.records, greatest(waiting - 200, 0)))::BIGINT AS held_back,
       ((max(waiting) - 1) // 200 * 2)::DOUBLE AS longest_wait_s
FROM queues q
GROUP BY ALL
