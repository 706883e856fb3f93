-- uses: readable_messages as wire_values, encoded_frames
SELECT * EXCLUDE (subject) FROM encoded_frames
UNION ALL
SELECT topic, msg_partition, msg_offset, msg_time, msg_key, NULL, NULL FROM decoded_messages WHERE msg_value IS NULL
