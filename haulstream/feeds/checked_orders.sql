-- uses: cell_rules
-- The view order_records with each record typed, and with the fault, if any, of its two ids and five times.
WITH listed AS (
    SELECT *, [nullif(cell, 'UNKNOWN') FOR cell IN [
        order_id, customer_id, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
        order_delivered_customer_date, order_estimated_delivery_date]] AS cells
    FROM order_records
), parsed AS (
    SELECT listed.*,
           [if(digits SIMILAR TO '[0-9a-fA-F]{32}', CAST(try_cast(digits AS UUID) AS VARCHAR), NULL)
            FOR digits IN [replace(trim(regexp_replace(cell, '^urn:uuid:', ''), '{}'), '-', '') FOR cell IN cells[:2]]]
                AS ids,
           [if(cell SIMILAR TO time_shape, try_cast(trim(cell) AS TIMESTAMP), NULL) FOR cell IN cells[3:]] AS times
    FROM listed, cell_rules
)
SELECT *,
       [CASE WHEN cells[place] IS NULL THEN if(place <= 3, 'missing', NULL)
             WHEN place <= 2 AND ids[place] IS NULL THEN 'bad_uuid'
             WHEN place > 2 AND times[place - 2] IS NULL THEN 'bad_time' END FOR place IN range(1, 8)] AS faults,
       {order_id: ids[1], customer_id: ids[2], order_status: nullif(order_status, 'UNKNOWN'),
        order_purchase_timestamp: times[1], order_approved_at: times[2], order_delivered_carrier_date: times[3],
        order_delivered_customer_date: times[4], order_estimated_delivery_date: times[5],
        orderhour: CAST(hour(times[1]) AS INTEGER), orderdayofweek: dayname(times[1])} AS typed
FROM parsed
