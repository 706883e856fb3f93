-- uses: candidate_order_keys as keyed_rows, key_partitions
SELECT strategy, CAST(msg_partition AS INTEGER) AS msg_partition,
       CAST(coalesce(sum(key_rows), 0) AS BIGINT) AS row_count,
       count(key_rows) AS key_count, coalesce(max(key_rows), 0) AS top_key_rows,
       row_count * 12 / (SELECT nullif(count(*), 0) FROM orders_raw) AS load_ratio
FROM unnest(['order_id', 'customer_id', 'order_status', 'combined']) AS strategies(strategy)
CROSS JOIN range(12) AS partitions(msg_partition)
LEFT JOIN (
    SELECT strategy, msg_partition,
           count(*) AS key_rows FROM keyed_rows JOIN key_partitions USING (msg_key) GROUP BY strategy, msg_partition,
           msg_key
) USING (strategy, msg_partition)
GROUP BY 1, 2
