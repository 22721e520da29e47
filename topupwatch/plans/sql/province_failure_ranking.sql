SELECT day, province, (rank() OVER (PARTITION BY day ORDER BY failures DESC))::INTEGER AS failure_rank,
       failures, total, failures / total AS failure_rate
FROM (
    SELECT day, province, count(*) FILTER (success = 0) AS failures, count(*) AS total
    FROM named_facts
    GROUP BY ALL
)
QUALIFY failure_rank <= 3 AND failures > 0
