-- uses: product_wire_values as wire_values, encoded_frames
SELECT poll_no, product_id, CAST(product_id AS VARCHAR) AS msg_key, value_hex FROM encoded_frames
