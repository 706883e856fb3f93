-- uses: order_wire_records as order_records, checked_orders
-- The order export as the order table holds it.
SELECT typed.*
FROM checked_orders
WHERE list_count(faults) = 0
QUALIFY row_number() OVER (PARTITION BY typed.order_id ORDER BY row_id DESC) = 1
