-- uses: decoded_messages
SELECT topic, schema_id, is_latest, count(*) AS message_count, min(msg_time) AS first_used, max(msg_time) AS last_used
FROM decoded_messages JOIN schema_fields USING (subject, schema_id)
WHERE record IS NOT NULL AND field_no = 1
GROUP BY ALL
