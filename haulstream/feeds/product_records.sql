-- uses: decoded_messages
-- The readable messages of the product topic.
SELECT CAST(record['product_id'] AS BIGINT) AS product_id, record['product_name'] AS product_name,
       record['category'] AS category, CAST(record['price'] AS DOUBLE) AS price, record['last_updated'] AS last_updated,
       msg_time, msg_partition, msg_offset
FROM decoded_messages
WHERE subject = 'product_updates-value' AND record IS NOT NULL
