SELECT *, CASE WHEN added_total = total THEN 'inserted' WHEN added_total > 0 THEN 'updated'
               ELSE 'unchanged' END AS change_kind
FROM (
    SELECT day, province_code, count(*) AS total, sum(success)::BIGINT AS success,
           sum(money)::DOUBLE AS money,
           count(*) FILTER (arrived_at >= TIMESTAMP '2024-03-03') AS added_total
    FROM facts
    GROUP BY ALL
)
