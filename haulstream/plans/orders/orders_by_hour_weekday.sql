-- uses: stored_orders
SELECT orderdayofweek, orderhour, count(order_id) AS order_count, count(DISTINCT customer_id) AS customer_count,
       coalesce(order_count / nullif(sum(order_count) OVER (), 0) * 100, 0) AS share_pct
FROM (
    SELECT dayname(moment) AS orderdayofweek, CAST(hour(moment) AS INTEGER) AS orderhour
    FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-01-08', INTERVAL 1 HOUR) AS one_week(moment)
)
LEFT JOIN stored_orders USING (orderdayofweek, orderhour)
GROUP BY orderdayofweek, orderhour
