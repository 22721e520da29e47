WITH numbered AS (
    SELECT account_key, arrived_at, success,
           sum(success) OVER (PARTITION BY account_key
                              ORDER BY arrived_at, topic_name, partition_id, record_offset) AS run,
           sum(success) OVER (PARTITION BY account_key) AS successes
    FROM facts
    WHERE account_key IS NOT NULL
)
SELECT account_key, row_number() OVER (PARTITION BY account_key ORDER BY run) AS streak_no,
       count(*) AS failures, min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at,
       run < successes AS recovered
FROM numbered
WHERE success = 0
GROUP BY account_key, run, successes
HAVING count(*) >= 3
