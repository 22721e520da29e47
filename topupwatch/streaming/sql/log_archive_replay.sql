SELECT day, count(*) AS total, sum(success)::BIGINT AS success, sum(money)::DOUBLE AS money,
       sum(cost_ms)::BIGINT AS cost_ms, count(*) FILTER (arrived_at < '2024-03-01') AS archived,
       count(*) FILTER (arrived_at >= '2024-03-01') AS streamed
FROM facts
GROUP BY day
