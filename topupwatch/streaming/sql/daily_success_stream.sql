SELECT 'S-' || day AS counter_key, sum(success)::BIGINT AS amount
FROM loosely_counted
GROUP BY ALL
