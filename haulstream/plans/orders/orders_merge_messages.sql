-- uses: order_rows_and_messages as order_records, checked_orders
WITH latest AS (
    SELECT typed, row_id IS NOT NULL AS in_target
    FROM checked_orders
    WHERE list_count(faults) = 0
    QUALIFY row_number() OVER (PARTITION BY typed.order_id, in_target ORDER BY row_id DESC, msg_time DESC,
        msg_partition DESC, msg_offset DESC) = 1
)
SELECT unnest(coalesce(sent, loaded)),
       CASE WHEN loaded IS NULL THEN 'inserted' WHEN coalesce(sent, loaded) IS DISTINCT FROM loaded THEN 'updated'
           ELSE 'unchanged' END AS change_kind
FROM (SELECT first(typed) FILTER (in_target) AS loaded,
    first(typed) FILTER (NOT in_target) AS sent FROM latest GROUP BY typed.order_id)
