-- uses: stored_orders
WITH customers AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (SELECT customer_id, CAST(date_trunc('month', min(order_purchase_timestamp)) AS DATE) AS cohort_month
        FROM stored_orders GROUP BY ALL)
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, order_purchase_timestamp) AS INTEGER) AS months_after,
       count(*) AS order_count, count(DISTINCT customer_id) AS active_customers,
       active_customers / min(cohort_size) * 100 AS retention_pct
FROM stored_orders JOIN customers USING (customer_id)
GROUP BY cohort_month, months_after
