-- uses: order_wire_records as order_records, checked_orders
WITH attempts AS (
    SELECT *, [[try_strptime(trim(cell), ['%m/%d/%Y %H:%M', '%Y/%m/%d %H:%M:%S', '%Y%m%dT%H%M%S'])
                FOR shape IN ['\d\d/\d\d/\d{4} \d\d:\d\d', '\d{4}/\d\d/\d\d \d\d:\d\d:\d\d', '\d{8}T\d{6}']
                IF trim(cell, ' ') SIMILAR TO shape][1] FOR cell IN cells[3:]] AS repairs
    FROM checked_orders
    WHERE list_count(ids) = 2 AND cells[3] IS NOT NULL AND list_contains(faults, 'bad_time')
)
SELECT row_id, ids[1] AS order_id, coalesce(times[1], repairs[1]) AS order_purchase_timestamp,
       coalesce(times[2], repairs[2]) AS order_approved_at,
       coalesce(times[3], repairs[3]) AS order_delivered_carrier_date,
       coalesce(times[4], repairs[4]) AS order_delivered_customer_date,
       coalesce(times[5], repairs[5]) AS order_estimated_delivery_date,
       CAST(list_count(repairs) AS INTEGER) AS repaired_cells, list_count(repairs) = list_count(faults) AS recovered
FROM attempts
