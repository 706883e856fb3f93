-- uses: decoded_messages
SELECT topic, msg_partition, msg_offset, msg_time, msg_key, schema_id AS old_schema_id, subject, record
FROM decoded_messages
WHERE record IS NOT NULL
