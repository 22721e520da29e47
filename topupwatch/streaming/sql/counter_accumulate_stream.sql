SELECT counter_key, field_name, sum(amount)::DOUBLE AS amount, count(*) AS writes,
       max(written_at) AS last_written_at
FROM (SELECT DISTINCT * FROM counter_writes)
GROUP BY ALL
