SELECT letter || '-' || day AS counter_key, field_name, sum(added)::DOUBLE AS amount
FROM (
    SELECT day, unnest(['A', 'A', 'A', 'A', 'B', 'B', 'C', 'D', 'D']) AS letter,
           unnest(['total', 'success', 'money', 'cost', 'total' || hour, 'success' || hour, province,
                   'C:' || hour || minute, 'M:' || hour || minute]) AS field_name,
           unnest([1, success, money, cost_ms, 1, success, success, success, money]) AS added
    FROM named_facts
)
GROUP BY ALL
