-- uses: cell_rules, order_wire_records
-- The source rows of the three producers, with their key and the field, if any, that they fail on.
SELECT 'logistics_data' AS topic, row_id AS source_id,
       if(coalesce(vehicle_no, '') IN missing_tokens, 'Unknown', vehicle_no) AS msg_key,
       if(coalesce(trip_start_date, '') IN missing_tokens, 'trip_start_date', NULL) AS failed_field,
       CAST(NULL AS TIMESTAMP) AS changed_at
FROM trips_raw, cell_rules
UNION ALL
SELECT 'ecommerce-orders', row_id, msg_key, NULL, NULL FROM order_wire_records
UNION ALL
SELECT 'product_updates', product_id, CAST(product_id AS VARCHAR),
       CASE WHEN product_name IS NULL THEN 'product_name' WHEN category IS NULL THEN 'category'
            WHEN price IS NULL THEN 'price' WHEN last_updated IS NULL THEN 'last_updated' END, last_updated
FROM products
