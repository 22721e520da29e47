WITH batches AS (
    SELECT topic_name, partition_id, record_offset,
           (row_number() OVER (PARTITION BY topic_name, partition_id ORDER BY record_offset) - 1)
               // 200 AS batch_no
    FROM recharge_log
)
SELECT batch_no, day, count(*) AS total, sum(success)::BIGINT AS success,
       sum(f.money)::DOUBLE AS money, sum(cost_ms)::BIGINT AS cost_ms,
       (sum(count(*)) OVER w)::BIGINT AS total_after, (sum(sum(f.money)) OVER w)::DOUBLE AS money_after
FROM facts f JOIN batches USING (topic_name, partition_id, record_offset)
GROUP BY batch_no, day
WINDOW w AS (PARTITION BY day ORDER BY batch_no)
