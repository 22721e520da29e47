SELECT day, province, n AS success, times[1] AS min_ms, times[(50 * n + 99) // 100] AS p50_ms,
       times[(95 * n + 99) // 100] AS p95_ms, times[(99 * n + 99) // 100] AS p99_ms,
       times[n] AS max_ms
FROM (
    SELECT day, province, count(*) AS n, list(cost_ms ORDER BY cost_ms) AS times
    FROM named_facts
    WHERE success = 1
    GROUP BY ALL
)
