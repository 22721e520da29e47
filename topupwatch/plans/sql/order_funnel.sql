SELECT day, channel_code, count(*) AS orders, count(*) FILTER (t.requested) AS requested,
       count(*) FILTER (is_paid) AS paid, count(*) FILTER (t.notified) AS notified,
       count(*) FILTER (malformed AND NOT t.notified) AS unreadable,
       count(t.credited) AS credited, count(t.credited) / count(*) AS "conversion"
FROM order_trails t
GROUP BY ALL
