SELECT day, hour, minute, sum(success)::BIGINT AS success, sum(money)::DOUBLE AS money
FROM facts
GROUP BY ALL
