-- uses: stored_orders
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS purchase_month, count(*) AS order_count,
       count(order_approved_at) AS approved_count, count(order_delivered_carrier_date) AS shipped_count,
       count(order_delivered_customer_date) AS delivered_count,
       avg(waits[1]) AS avg_approval_hours, avg(waits[2]) AS avg_handover_hours, avg(waits[3]) AS avg_delivery_hours,
       count(*) FILTER (late) AS late_count, coalesce(late_count / nullif(count(late), 0) * 100, 0) AS late_pct
FROM (
    SELECT *, CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE) AS late,
           [if(stage >= order_purchase_timestamp, date_diff('microsecond', order_purchase_timestamp, stage) / 3600e6,
               NULL)
            FOR stage IN [order_approved_at, order_delivered_carrier_date, order_delivered_customer_date]] AS waits
    FROM stored_orders
)
GROUP BY purchase_month
