SELECT time_bucket(INTERVAL 5 MINUTE, started_at) - to_minutes(back) AS window_start, province,
       count(*) AS total, sum(succeeded)::BIGINT AS success, avg(succeeded) AS success_rate
FROM (SELECT started_at, province, success AS succeeded, unnest([0, 5, 10]) AS back FROM named_facts)
GROUP BY ALL
