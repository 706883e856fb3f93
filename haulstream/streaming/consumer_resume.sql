-- uses: all_messages
SELECT DISTINCT topic, msg_partition, msg_offset, msg_time, msg_key,
       CAST(octet_length(msg_value) AS INTEGER) AS value_bytes
FROM all_messages
LEFT JOIN (
    SELECT topic, msg_partition, arg_max(next_offset, commit_id) AS next_offset FROM group_offsets
    WHERE group_name = 'loader' GROUP BY ALL
) USING (topic, msg_partition)
WHERE msg_value IS NOT NULL AND coalesce(msg_offset >= next_offset, subject <> 'product_updates-value')
