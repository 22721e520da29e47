WITH flights AS (
    SELECT request_id, day, hour, started_at, min(notified_at) AS ended_at
    FROM facts
    GROUP BY ALL
    HAVING ended_at > started_at
),
loads AS (
    SELECT instant, sum(sum(step)) OVER (ORDER BY instant) AS in_flight
    FROM (SELECT unnest([started_at, ended_at]) AS instant, unnest([1, -1]) AS step FROM flights)
    GROUP BY instant
)
SELECT day, hour, count(*) AS orders, max(in_flight)::BIGINT AS peak_in_flight,
       first(started_at ORDER BY in_flight DESC, started_at) AS peak_at
FROM flights JOIN loads ON instant = started_at
GROUP BY ALL
