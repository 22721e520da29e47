SELECT day, hour, minute, province_code, count(*) AS total, sum(success)::BIGINT AS success,
       sum(money)::DOUBLE AS money, sum(cost_ms)::BIGINT AS cost_ms
FROM facts
GROUP BY ALL
