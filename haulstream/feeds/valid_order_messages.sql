-- uses: order_message_records as order_records, checked_orders
-- The valid messages of the order topic, typed.
SELECT typed.*, msg_time, msg_partition, msg_offset FROM checked_orders WHERE list_count(faults) = 0
