WITH bad_hours AS (
    SELECT province, date_trunc('hour', started_at) AS hour_start, count(*) AS total,
           count(*) FILTER (success = 0) AS failures
    FROM named_facts
    GROUP BY ALL
    HAVING total >= 5 AND 2 * failures >= total
),
islands AS (
    SELECT *, hour_start - to_hours(row_number() OVER (PARTITION BY province ORDER BY hour_start)) AS island
    FROM bad_hours
)
SELECT province, min(hour_start) AS started_at, max(hour_start) + INTERVAL 1 HOUR AS ended_at,
       sum(total)::BIGINT AS total, sum(failures)::BIGINT AS failures
FROM islands
GROUP BY province, island
