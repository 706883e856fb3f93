-- uses: producer_rows as keyed_rows, key_partitions
SELECT topic, source_id, msg_key, failed_field IS NULL AS delivered,
       if(delivered, msg_partition, NULL) AS msg_partition,
       if(delivered, row_number() OVER (PARTITION BY topic, msg_partition, delivered ORDER BY changed_at,
           source_id) - 1, NULL) AS msg_offset,
       failed_field
FROM keyed_rows JOIN key_partitions USING (msg_key)
