SELECT coalesce(lower(service_name), '') AS service, field_name,
       CASE kinds[list_position(names, field_name)]
           WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
           WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type,
       count(*) AS records, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM (
    SELECT service_name, arrived_at, names, list_reverse(json_type(document, '$.*')) AS kinds,
           unnest(list_distinct(names)) AS field_name
    FROM parsed
)
GROUP BY ALL
