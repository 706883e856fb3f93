-- uses: order_wire_values as wire_values, encoded_frames as keyed_rows, key_partitions
SELECT row_id, msg_key, msg_partition,
       row_number() OVER (PARTITION BY msg_partition ORDER BY row_id) - 1 AS msg_offset, value_hex
FROM keyed_rows JOIN key_partitions USING (msg_key)
