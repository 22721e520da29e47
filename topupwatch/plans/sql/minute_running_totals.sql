WITH grid AS (
    SELECT day, lpad((n // 60)::VARCHAR, 2, '0') AS "hour", lpad((n % 60)::VARCHAR, 2, '0') AS "minute"
    FROM (SELECT day, unnest(range(1440)) AS n FROM (SELECT DISTINCT day FROM facts))
),
minutes AS (
    SELECT day, hour, minute, coalesce(sum(success), 0) AS won, coalesce(sum(money), 0) AS taken
    FROM grid LEFT JOIN facts USING (day, hour, minute)
    GROUP BY ALL
)
SELECT day, hour, minute, won::BIGINT AS success, taken::DOUBLE AS money,
       (sum(won) OVER w)::BIGINT AS success_so_far, (sum(taken) OVER w)::DOUBLE AS money_so_far
FROM minutes
WINDOW w AS (PARTITION BY day ORDER BY hour, minute)
