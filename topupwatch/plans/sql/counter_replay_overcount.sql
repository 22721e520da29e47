WITH sent AS (
    SELECT counter_key, field_name, count(*) AS n, sum(amount) AS amount
    FROM counter_writes
    GROUP BY ALL
),
once AS (
    SELECT counter_key, field_name, count(*) AS n, sum(amount) AS amount
    FROM (SELECT DISTINCT * FROM counter_writes)
    GROUP BY ALL
)
SELECT counter_key, field_name, sent.n - once.n AS extra_writes, sent.amount::DOUBLE AS amount_sent,
       once.amount::DOUBLE AS amount_once, (once.amount - sent.amount)::DOUBLE AS correction
FROM sent JOIN once USING (counter_key, field_name)
WHERE sent.n > once.n
