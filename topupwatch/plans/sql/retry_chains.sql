WITH RECURSIVE retries AS (SELECT request_id, retry_of FROM facts WHERE retry_of <> ''),
links AS (
    SELECT DISTINCT unnest([request_id, retry_of]) AS a, unnest([retry_of, request_id]) AS b
    FROM retries
),
reachable(id, other) AS (
    SELECT a, a FROM links
    UNION
    SELECT id, b FROM reachable JOIN links ON other = a
),
chains AS (SELECT id, min(other) AS first_id FROM reachable GROUP BY id),
outcomes AS (SELECT request_id AS id, max(success) AS success FROM facts GROUP BY ALL)
SELECT first_id, max(id) AS last_id, count(*) AS attempts,
       count(*) FILTER (success = 1) AS succeeded, count(*) FILTER (success IS NULL) AS unseen
FROM chains LEFT JOIN outcomes USING (id)
GROUP BY ALL
HAVING attempts >= 2
