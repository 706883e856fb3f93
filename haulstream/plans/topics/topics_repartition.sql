-- uses: all_messages as keyed_rows, key_partitions
SELECT topic, new_partition AS msg_partition,
       row_number() OVER (PARTITION BY topic, new_partition ORDER BY msg_time, old_partition, old_offset) - 1
           AS msg_offset,
       old_partition, old_offset, msg_time, msg_key, value_hex
FROM (
    SELECT DISTINCT topic, keyed_rows.msg_partition AS old_partition, msg_offset AS old_offset, msg_time, msg_key,
           lower(hex(msg_value)) AS value_hex,
           CAST(if(msg_key IS NULL, old_partition % 24 + 24, checksum) % 24 AS INTEGER) AS new_partition
    FROM keyed_rows LEFT JOIN key_partitions USING (msg_key)
)
