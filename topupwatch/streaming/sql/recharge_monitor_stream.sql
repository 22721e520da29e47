WITH unread AS (
    SELECT topic_name, partition_id, record_offset, arrived_at
    FROM recharge_log
    LEFT JOIN (FROM streaming_offset WHERE group_id = 'monitor') USING (topic_name, partition_id)
    WHERE topic_name IN ('topup_app', 'topup_web')
      AND (next_offset IS NULL OR record_offset >= next_offset)
),
marked AS (
    SELECT day, hour, minute, province, success, money, cost_ms, arrived_at,
           coalesce(arrived_at > lag(arrived_at) OVER w + INTERVAL 48 HOUR, true) AS is_birth
    FROM named_facts SEMI JOIN unread USING (topic_name, partition_id, record_offset)
    WINDOW w AS (PARTITION BY day ORDER BY arrived_at)
),
last_lives AS (
    SELECT day, max(arrived_at) FILTER (is_birth) AS born_at,
           max(arrived_at) + INTERVAL 48 HOUR AS expires_at
    FROM marked
    GROUP BY ALL
)
SELECT letter || '-' || day AS counter_key, field_name, sum(added)::DOUBLE AS amount, expires_at
FROM (
    SELECT day, expires_at, unnest(['A', 'A', 'A', 'A', 'B', 'B', 'C', 'D', 'D']) AS letter,
           unnest(['total', 'success', 'money', 'cost', 'total' || hour, 'success' || hour, province,
                   'C:' || hour || minute, 'M:' || hour || minute]) AS field_name,
           unnest([1, success, money, cost_ms, 1, success, success, success, money]) AS added
    FROM marked JOIN last_lives USING (day)
    WHERE arrived_at >= born_at AND expires_at >= (SELECT max(arrived_at) FROM unread)
)
GROUP BY ALL
