-- uses: trips_publish
WITH ends AS (
    SELECT msg_partition, max(msg_offset) + 1 AS end_offset FROM trip_messages GROUP BY ALL
), sent AS (
    SELECT row_id, (row_number() OVER (ORDER BY row_id) - 1) // (SELECT (count(*) + 7) // 8 FROM trips_raw) AS batch_no,
           msg_partition, msg_offset + coalesce(end_offset, 0) AS msg_offset, value_hex
    FROM trips_publish LEFT JOIN ends USING (msg_partition)
)
SELECT row_id, if(vehicle_no IS NULL OR vehicle_no IN missing_tokens, 'Unknown', vehicle_no) AS msg_key,
       batch_no IS NOT NULL AS delivered, sent.* EXCLUDE (row_id)
FROM trips_raw LEFT JOIN sent USING (row_id), cell_rules
