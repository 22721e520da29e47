SELECT day, band, count(*) AS total, sum(money)::DOUBLE AS money,
       count(*) / sum(count(*)) OVER (PARTITION BY day) AS share
FROM (
    SELECT day, money,
           CASE WHEN arrived_at < notified_at THEN 'early'
                WHEN arrived_at <= notified_at + INTERVAL 2 SECOND THEN 'within_2s'
                WHEN arrived_at <= notified_at + INTERVAL 1 MINUTE THEN 'within_1m'
                WHEN arrived_at <= notified_at + INTERVAL 1 HOUR THEN 'within_1h'
                WHEN arrived_at <= notified_at + INTERVAL 48 HOUR THEN 'within_48h'
                ELSE 'later' END AS band
    FROM facts
)
GROUP BY day, band
