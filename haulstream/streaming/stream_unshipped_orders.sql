-- uses: valid_order_messages
SELECT order_id, min(msg_time) AS first_seen, first_seen + INTERVAL 72 HOURS AS deadline,
       min(msg_time) FILTER (order_delivered_carrier_date IS NOT NULL OR order_status IN ('canceled', 'unavailable'))
           AS settled_at
FROM valid_order_messages
GROUP BY order_id
HAVING deadline < (SELECT max(msg_time) FROM valid_order_messages) AND (settled_at IS NULL OR settled_at > deadline)
