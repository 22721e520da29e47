WITH applied AS (
    SELECT *, max(change_id) OVER txn AS committed_as
    FROM wordcount_changes
    WINDOW txn AS (PARTITION BY txn_id)
    QUALIFY bool_and(
        change_kind = 'delete' OR change_kind = 'insert' AND (
            count_text IS NULL OR regexp_full_match(count_text, '[+-]?[0-9]+')
                                  AND TRY_CAST(count_text AS INTEGER) IS NOT NULL)
    ) OVER txn
),
turns AS (SELECT *, row_number() OVER (ORDER BY committed_as, change_id) AS turn FROM applied),
added AS (
    SELECT words, word_count, 0 AS turn FROM wordcount
    UNION ALL
    SELECT words, TRY_CAST(count_text AS INTEGER), turn FROM turns WHERE change_kind = 'insert'
)
SELECT words, word_count
FROM added
WHERE NOT EXISTS (
    SELECT 1 FROM turns
    WHERE change_kind = 'delete' AND turns.words = added.words AND turns.turn > added.turn
)
