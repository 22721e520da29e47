SELECT province_code, arrived_at AS silent_from,
       lead(arrived_at) OVER (PARTITION BY province_code ORDER BY arrived_at) AS silent_until
FROM facts SEMI JOIN province_codes USING (province_code)
WHERE arrived_at BETWEEN started_at AND started_at + INTERVAL 10 MINUTE
QUALIFY coalesce(silent_until, (SELECT max(arrived_at) FROM recharge_log))
    > silent_from + INTERVAL 2 HOUR
