WITH marked AS (
    SELECT *, coalesce(written_at > lag(written_at) OVER w + INTERVAL 48 HOUR, true) AS is_birth
    FROM (SELECT DISTINCT * FROM counter_writes WHERE NOT starts_with(counter_key, 'S-'))
    WINDOW w AS (PARTITION BY counter_key ORDER BY written_at)
),
lives AS (
    SELECT *, count(*) FILTER (is_birth) OVER (PARTITION BY counter_key ORDER BY written_at) AS life
    FROM marked
)
SELECT counter_key, life::INTEGER AS life_no, min(written_at) AS first_written_at,
       max(written_at) + INTERVAL 48 HOUR AS expires_at, count(*) AS writes,
       count(DISTINCT field_name) AS fields,
       expires_at >= (SELECT max(written_at) FROM counter_writes) AS alive
FROM lives
GROUP BY counter_key, life
