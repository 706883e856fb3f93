-- uses: stored_orders
SELECT order_id, 'out_of_order' AS finding, order_status
FROM stored_orders
WHERE order_approved_at < order_purchase_timestamp
   OR order_delivered_carrier_date < greatest(order_purchase_timestamp, order_approved_at)
   OR order_delivered_customer_date < greatest(order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date)
UNION ALL
SELECT order_id, 'skipped_stage', order_status
FROM stored_orders
WHERE (order_approved_at IS NULL AND order_delivered_carrier_date IS NOT NULL)
   OR (order_delivered_carrier_date IS NULL AND order_delivered_customer_date IS NOT NULL)
UNION ALL
SELECT order_id, if(order_delivered_customer_date IS NULL, 'delivered_without_time', 'time_without_delivered'),
       order_status
FROM stored_orders
WHERE (order_status IS NOT DISTINCT FROM 'delivered') = (order_delivered_customer_date IS NULL)
