WITH latest AS (
    SELECT * FROM offset_commits
    QUALIFY row_number() OVER (PARTITION BY group_id, topic_name, partition_id
                               ORDER BY committed_at DESC, commit_id DESC) = 1
)
SELECT group_id, topic_name, partition_id, coalesce(until_offset, s.next_offset) AS next_offset,
       CASE WHEN s.next_offset IS NULL THEN 'inserted' WHEN until_offset IS NULL THEN 'kept'
            ELSE 'replaced' END AS change_kind
FROM streaming_offset s FULL JOIN latest USING (group_id, topic_name, partition_id)
