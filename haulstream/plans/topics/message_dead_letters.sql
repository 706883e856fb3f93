-- uses: decoded_messages
SELECT topic, msg_partition, msg_offset, msg_time, msg_key, reason, schema_id,
       value_hex FROM decoded_messages WHERE reason IS NOT NULL
