WITH hours AS (
    SELECT day, hour, province, count(*) AS total, sum(money)::DOUBLE AS money
    FROM named_facts
    GROUP BY ALL
),
previous AS (
    SELECT * REPLACE (strftime(strptime(day, '%Y%m%d') + INTERVAL 1 DAY, '%Y%m%d') AS "day")
    FROM hours
)
SELECT day, hour, province, coalesce(h.total, 0) AS total, coalesce(h.money, 0) AS money,
       coalesce(p.total, 0) AS previous_total, coalesce(p.money, 0) AS previous_money,
       (coalesce(h.total, 0) - p.total) / p.total AS total_change
FROM hours h FULL JOIN previous p USING (day, hour, province)
WHERE day IN (SELECT day FROM hours)
