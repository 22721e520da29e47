WITH deadlines AS (SELECT counter_key, max(expires_at) AS stored_deadline FROM counter_store GROUP BY ALL),
marked AS (
    SELECT *, NOT starts_with(counter_key, 'S-')
              AND written_at > coalesce(lag(written_at) OVER w + INTERVAL 48 HOUR, stored_deadline)
              AS wipes
    FROM (SELECT DISTINCT * FROM counter_writes) LEFT JOIN deadlines USING (counter_key)
    WINDOW w AS (PARTITION BY counter_key ORDER BY written_at)
),
written AS (
    SELECT counter_key, max(written_at) FILTER (wipes) AS wiped_at,
           max(written_at) + INTERVAL 48 HOUR AS renewed_deadline
    FROM marked
    GROUP BY ALL
),
amounts AS (
    SELECT counter_key, field_name, amount, written_at FROM marked
    UNION ALL
    SELECT counter_key, field_name, amount, NULL FROM counter_store
),
merged AS (
    SELECT counter_key, field_name, sum(amount)::DOUBLE AS amount,
           CASE WHEN NOT starts_with(counter_key, 'S-')
                THEN coalesce(renewed_deadline, stored_deadline) END AS expires_at
    FROM amounts LEFT JOIN written USING (counter_key) LEFT JOIN deadlines USING (counter_key)
    WHERE wiped_at IS NULL OR written_at >= wiped_at
    GROUP BY ALL
)
SELECT * FROM merged
WHERE coalesce(expires_at >= (SELECT max(written_at) FROM counter_writes), true)
