-- uses: valid_order_messages
SELECT * EXCLUDE (msg_time, msg_partition, msg_offset)
FROM valid_order_messages
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC) = 1
