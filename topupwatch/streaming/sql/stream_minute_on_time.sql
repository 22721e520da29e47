SELECT day, hour, minute, count(*) FILTER (NOT is_late AND succeeded) AS success,
       coalesce(sum(taken) FILTER (NOT is_late), 0)::DOUBLE AS money,
       count(*) FILTER (is_late) AS late_total,
       coalesce(sum(taken) FILTER (is_late), 0)::DOUBLE AS late_money
FROM (
    SELECT day, hour, minute, success = 1 AS succeeded, money AS taken,
           arrived_at >= date_trunc('minute', started_at) + INTERVAL 11 MINUTE AS is_late
    FROM facts
)
GROUP BY ALL
