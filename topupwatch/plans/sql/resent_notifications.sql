WITH lines AS (
    SELECT day, count(*) - 1 AS copies, (count(*) - 1) * min(money) AS money,
           count(DISTINCT topic_name) > 1 AS crossed, max(arrived_at) - min(arrived_at) AS span
    FROM facts
    GROUP BY day, payload
    HAVING count(*) > 1
)
SELECT day,
       CASE WHEN span <= INTERVAL 2 SECOND THEN 'within_2s'
            WHEN span <= INTERVAL 1 MINUTE THEN 'within_1m'
            WHEN span <= INTERVAL 1 HOUR THEN 'within_1h'
            WHEN span <= INTERVAL 48 HOUR THEN 'within_48h'
            ELSE 'later' END AS band,
       count(*) AS lines, count(*) FILTER (crossed) AS across_topics,
       sum(copies)::BIGINT AS extra_total, sum(money)::DOUBLE AS extra_money
FROM lines
GROUP BY ALL
