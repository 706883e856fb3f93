-- uses: readable_messages as wire_values, encoded_frames
-- Avro writes no names, and an int like a long. So only the schema id differs from a frame of the latest schema.
SELECT encoded_frames.msg_key, printf('00%08x', 200001) || value_hex[11:] AS value_hex,
       CAST(record['product_id'] AS BIGINT) AS product_id, record['product_name'] AS product_name,
       record['category'] AS category, CAST(record['price'] AS DOUBLE) AS price, record['last_updated'] AS last_updated
FROM encoded_frames JOIN wire_values USING (subject, msg_partition, msg_offset)
WHERE subject = 'product_updates-value' AND try_cast(record['product_id'] AS INTEGER) IS NOT NULL
