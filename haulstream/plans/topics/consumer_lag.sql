-- uses: all_messages
WITH positions AS (
    SELECT group_name, topic, msg_partition, arg_max(next_offset, commit_id) AS next_offset
    FROM (
        SELECT * FROM group_offsets
        UNION ALL BY NAME
        SELECT DISTINCT group_name, topic, all_messages.msg_partition FROM group_offsets JOIN all_messages USING (topic)
    )
    GROUP BY ALL
)
SELECT positions.*, max(msg_offset) + 1 AS end_offset,
       count(DISTINCT msg_offset) FILTER ((msg_offset < next_offset) IS NOT TRUE) AS pending_messages,
       min(msg_time) FILTER ((msg_offset < next_offset) IS NOT TRUE) AS oldest_pending
FROM positions LEFT JOIN all_messages USING (topic, msg_partition)
GROUP BY ALL
