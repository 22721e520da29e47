WITH marked AS (
    SELECT account_key, started_at, success, money,
           coalesce(started_at > lag(started_at) OVER w + INTERVAL 30 MINUTE, true) AS opens
    FROM facts
    WHERE account_key IS NOT NULL
    WINDOW w AS (PARTITION BY account_key ORDER BY started_at)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY account_key ORDER BY started_at) AS session_no
    FROM marked
)
SELECT account_key, min(started_at) AS first_start, max(started_at) AS last_start, count(*) AS total,
       sum(success)::BIGINT AS success, sum(money)::DOUBLE AS money
FROM numbered
GROUP BY account_key, session_no
