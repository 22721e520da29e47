WITH marked AS (
    SELECT day, money, arrived_at,
           coalesce(arrived_at > lag(arrived_at) OVER w + INTERVAL 48 HOUR, false) AS restarts_day
    FROM facts
    WINDOW w AS (PARTITION BY day ORDER BY arrived_at)
),
restarted AS (
    SELECT day, count(*) AS restarts, max(arrived_at) AS restarted_at
    FROM marked
    WHERE restarts_day
    GROUP BY ALL
)
SELECT day, restarts, restarted_at, count(*) AS total, sum(m.money)::DOUBLE AS money,
       count(*) FILTER (arrived_at < restarted_at) AS lost_total,
       (sum(m.money) FILTER (arrived_at < restarted_at))::DOUBLE AS lost_money
FROM marked m JOIN restarted USING (day)
GROUP BY ALL
