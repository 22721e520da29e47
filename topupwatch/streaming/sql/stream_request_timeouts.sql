WITH requests AS (
    SELECT request_id, min(arrived_at) AS requested_at
    FROM parsed
    WHERE lower(service_name) = 'sendrechargereq' AND request_id IS NOT NULL
    GROUP BY ALL
)
SELECT request_id, requested_at,
       CASE WHEN (SELECT max(arrived_at) FROM recharge_log) > requested_at + INTERVAL 30 MINUTE
            THEN 'timed_out' ELSE 'pending' END AS state
FROM requests
WHERE NOT EXISTS (
    SELECT 1 FROM facts
    WHERE facts.request_id = requests.request_id
      AND arrived_at BETWEEN requested_at - INTERVAL 30 MINUTE AND requested_at + INTERVAL 30 MINUTE
)
