-- uses: orders_consume
SELECT CAST(order_purchase_timestamp AS DATE) AS purchase_date, order_status,
       count(*) AS order_count FROM orders_consume GROUP BY ALL
