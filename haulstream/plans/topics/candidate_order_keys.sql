-- uses: order_wire_records
SELECT unnest(['order_id', 'customer_id', 'order_status', 'combined']) AS strategy,
       unnest([order_id, customer_id, order_status, msg_key]) AS msg_key
FROM order_wire_records
