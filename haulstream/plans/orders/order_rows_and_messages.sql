-- uses: order_wire_records, order_message_records
SELECT * FROM order_wire_records UNION ALL BY NAME SELECT * FROM order_message_records
