WITH RECURSIVE doc AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingle AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 4, 1) + 1),
        lambda i: array_to_string(words[i:i + 4], ' '))) AS wording
    FROM doc WHERE len(words) > 0
), sized AS (
    SELECT doc_id, count(wording) AS n FROM doc LEFT JOIN shingle USING (doc_id) GROUP BY doc_id
), pair AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS shared
    FROM shingle a JOIN shingle b USING (wording) GROUP BY ALL
), link AS (
    SELECT a, b, 2 * shared = x.n + y.n AS same
    FROM pair JOIN sized x ON x.doc_id = a JOIN sized y ON y.doc_id = b
    WHERE 100 * shared >= 75 * (x.n + y.n - shared)
), reach AS (
    SELECT doc_id, doc_id AS other FROM doc
    UNION
    SELECT doc_id, b FROM reach JOIN link ON a = other
)
SELECT doc_id, n AS n_shingles,
    (SELECT min(other) FROM reach WHERE reach.doc_id = sized.doc_id) AS component_id,
    coalesce((SELECT min(b) FROM link WHERE a = doc_id AND same), doc_id) AS class_id
FROM sized
