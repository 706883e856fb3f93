-- uses: stored_orders
SELECT customer_id, row_number() OVER purchases AS order_no, order_id, order_status,
       order_purchase_timestamp AS purchased_at,
       date_diff('microsecond', lag(purchased_at) OVER purchases, purchased_at) / 86400e6 AS days_since_previous,
       count(*) OVER (PARTITION BY customer_id) AS customer_orders
FROM stored_orders
WINDOW purchases AS (PARTITION BY customer_id ORDER BY order_purchase_timestamp, order_id)
