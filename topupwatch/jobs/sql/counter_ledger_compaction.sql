SELECT strftime(written_at, '%Y%m%d') AS write_day, counter_key, field_name,
       sum(amount)::DOUBLE AS amount, count(*) AS writes,
       min(written_at) AS first_written_at, max(written_at) AS last_written_at
FROM (SELECT DISTINCT * FROM counter_writes)
GROUP BY ALL
