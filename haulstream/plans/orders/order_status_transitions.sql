-- uses: valid_order_messages
WITH stays AS (
    SELECT *
    FROM valid_order_messages
    WHERE order_status IS NOT NULL
    QUALIFY lag(order_status) OVER (PARTITION BY order_id ORDER BY msg_time, msg_partition,
        msg_offset) IS DISTINCT FROM order_status
)
SELECT from_status, to_status, count(*) AS transition_count, avg(wait) AS avg_wait_hours
FROM (
    SELECT lag(order_status) OVER history AS from_status, order_status AS to_status,
           date_diff('microsecond', lag(msg_time) OVER history, msg_time) / 3600e6 AS wait
    FROM stays
    WINDOW history AS (PARTITION BY order_id ORDER BY msg_time, msg_partition, msg_offset)
)
GROUP BY ALL
