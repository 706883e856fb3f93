-- uses: order_wire_records
SELECT row_id, msg_key, 'ecommerce-orders-value' AS subject,
       CAST(to_json(order_wire_records) AS MAP(VARCHAR, VARCHAR)) AS record
FROM order_wire_records
