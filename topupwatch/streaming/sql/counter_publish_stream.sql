WITH paused AS (
    SELECT *, time_bucket(INTERVAL 2 SECOND, arrived_at) AS batch_start,
           coalesce(arrived_at > lag(arrived_at) OVER (PARTITION BY day ORDER BY arrived_at)
                                 + INTERVAL 48 HOUR, true) AS opens
    FROM named_facts
), written AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY day ORDER BY arrived_at) AS life,
           max(arrived_at) OVER batch + INTERVAL 48 HOUR AS expires_at,
           bool_or(opens) OVER batch AS fresh
    FROM paused WINDOW batch AS (PARTITION BY day, batch_start)
), increments AS (
    SELECT batch_start, life, expires_at, fresh,
           unnest(['A', 'A', 'A', 'A', 'B', 'B', 'C', 'D', 'D']) || '-' || day AS counter_key,
           unnest(['total', 'success', 'money', 'cost', 'total' || hour, 'success' || hour, province,
                   'C:' || hour || minute, 'M:' || hour || minute]) AS field_name,
           unnest([1, success, money, cost_ms, 1, success, success, success, money]) AS step
    FROM written
)
SELECT batch_start, counter_key, field_name, sum(step)::DOUBLE AS added,
       (sum(sum(step)) OVER (PARTITION BY counter_key, field_name, life ORDER BY batch_start))::DOUBLE
           AS amount,
       expires_at, fresh
FROM increments
GROUP BY batch_start, counter_key, field_name, life, expires_at, fresh
