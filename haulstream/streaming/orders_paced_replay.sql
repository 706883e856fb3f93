-- uses: order_wire_records
SELECT row_id, msg_key, (row_number() OVER (ORDER BY row_id) - 1) // ((count(*) OVER () + 7) // 8) AS batch_no
FROM order_wire_records
