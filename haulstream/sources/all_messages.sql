-- The rows of the three topics as delivered, each with the subject of its table.
SELECT *, 'logistics_data-value' AS subject FROM trip_messages
UNION ALL
SELECT *, 'ecommerce-orders-value' FROM order_messages
UNION ALL
SELECT *, 'product_updates-value' FROM product_messages
