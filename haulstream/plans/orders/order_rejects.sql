-- uses: order_wire_records as order_records, checked_orders
SELECT row_id,
       ['order_id', 'customer_id', 'order_purchase_timestamp', 'order_approved_at', 'order_delivered_carrier_date',
        'order_delivered_customer_date', 'order_estimated_delivery_date'][failed[1]] AS field_name,
       faults[failed[1]] AS reason, to_json(orders_raw) ->> field_name AS raw_value,
       CAST(len(failed) AS INTEGER) AS failed_fields
FROM (SELECT row_id, faults, [place FOR place IN range(1, 8) IF faults[place] IS NOT NULL] AS failed
    FROM checked_orders)
JOIN orders_raw USING (row_id)
WHERE len(failed) > 0
