-- uses: decoded_messages
-- The readable messages of the order topic.
SELECT msg_time, msg_partition, msg_offset, record['order_id'] AS order_id, record['customer_id'] AS customer_id,
       record['order_status'] AS order_status, record['order_purchase_timestamp'] AS order_purchase_timestamp,
       record['order_approved_at'] AS order_approved_at,
       record['order_delivered_carrier_date'] AS order_delivered_carrier_date,
       record['order_delivered_customer_date'] AS order_delivered_customer_date,
       record['order_estimated_delivery_date'] AS order_estimated_delivery_date
FROM decoded_messages
WHERE subject = 'ecommerce-orders-value' AND record IS NOT NULL
