SELECT commit_id, group_id, topic_name, partition_id, committed_at,
       lag(until_offset) OVER w AS expected_offset, from_offset,
       CASE WHEN from_offset < expected_offset THEN 'replay' ELSE 'skip' END AS break_kind,
       abs(from_offset - expected_offset) AS offsets
FROM (SELECT DISTINCT * FROM offset_commits)
WINDOW w AS (PARTITION BY group_id, topic_name, partition_id ORDER BY committed_at, commit_id)
QUALIFY offsets > 0
