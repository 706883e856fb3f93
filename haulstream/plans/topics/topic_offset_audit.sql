-- uses: all_messages
SELECT topic, msg_partition, count(DISTINCT msg_offset) AS message_count, count(*) - message_count AS redelivered_rows,
       count(DISTINCT msg_offset) FILTER (msg_value IS NULL) AS tombstones, min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset, count(*) FILTER (gap > 0) AS gap_count,
       last_offset - first_offset + 1 - message_count AS absent_offsets, greatest(max(gap), 0) AS longest_gap
FROM (SELECT *, lead(msg_offset) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset) - msg_offset - 1 AS gap
    FROM all_messages)
GROUP BY topic, msg_partition
