-- uses: consumed_trips
-- 0f32 are the low 16 bits of the CRC-32 of the topic's name.
SELECT msg_partition, msg_offset, printf('0f32%04x%016x', msg_partition, msg_offset) AS doc_id,
       * EXCLUDE (msg_time, msg_partition, msg_offset)
FROM consumed_trips
