SELECT day, count(*) AS total,
       coalesce(sum(fee) FILTER (success = 1), 0)::DOUBLE AS money,
       coalesce(sum(cost_ms), 0)::BIGINT AS cost_ms,
       count(*) FILTER (success = 1 AND fee IS NULL) AS without_fee,
       count(*) FILTER (success = 1 AND (started_at IS NULL OR notified_at IS NULL)) AS without_time
FROM loosely_counted
GROUP BY ALL
