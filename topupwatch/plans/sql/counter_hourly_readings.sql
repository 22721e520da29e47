WITH marked AS (
    SELECT *, coalesce(written_at > lag(written_at) OVER w + INTERVAL 48 HOUR, true) AS is_birth
    FROM (SELECT DISTINCT * FROM counter_writes WHERE starts_with(counter_key, 'A-'))
    WINDOW w AS (PARTITION BY counter_key ORDER BY written_at)
),
hours AS (
    SELECT counter_key,
           unnest(generate_series(date_trunc('hour', min(written_at)),
                                  max(written_at) + INTERVAL 48 HOUR, INTERVAL 1 HOUR)) AS read_at
    FROM marked
    GROUP BY counter_key
),
visible AS (
    SELECT counter_key, read_at, max(written_at) FILTER (is_birth) AS born_at
    FROM hours JOIN marked USING (counter_key)
    WHERE written_at <= read_at
    GROUP BY ALL
    HAVING read_at <= max(written_at) + INTERVAL 48 HOUR
)
SELECT read_at, counter_key, field_name, sum(amount)::DOUBLE AS amount
FROM visible JOIN marked USING (counter_key)
WHERE written_at BETWEEN born_at AND read_at
GROUP BY ALL
