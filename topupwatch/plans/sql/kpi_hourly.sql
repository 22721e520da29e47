SELECT day, hour, count(*) AS total, sum(success)::BIGINT AS success
FROM facts
GROUP BY ALL
