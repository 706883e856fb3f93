-- uses: product_records, cell_rules
-- The last message for each product and time of change.
SELECT product_id, product_name, category, price, changed_at AS last_updated
FROM (SELECT *, try_cast(trim(last_updated) AS TIMESTAMP) AS changed_at FROM product_records), cell_rules
WHERE last_updated SIMILAR TO time_shape AND changed_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id, changed_at ORDER BY msg_time DESC, msg_partition DESC,
    msg_offset DESC) = 1
