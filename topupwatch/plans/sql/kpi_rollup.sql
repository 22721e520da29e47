SELECT CASE grouping(day, hour, province)
           WHEN 7 THEN 'all' WHEN 3 THEN 'day' WHEN 1 THEN 'day_hour' WHEN 6 THEN 'province'
           WHEN 2 THEN 'day_province' ELSE 'day_hour_province' END AS grain,
       day, hour, province, count(*) AS total, sum(f.success)::BIGINT AS success,
       sum(money)::DOUBLE AS money, sum(f.cost_ms)::BIGINT AS cost_ms,
       sum(f.success) / count(*) AS success_rate,
       sum(f.cost_ms) / nullif(sum(f.success), 0) AS mean_cost_ms
FROM named_facts f
GROUP BY GROUPING SETS ((), (day), (day, hour), (province), (day, province), (day, hour, province))
HAVING count(*) > 0
