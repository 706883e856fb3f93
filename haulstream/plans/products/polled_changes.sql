-- uses: complete_polled_rows
-- What polling strictly after the mark sends.
SELECT poll_no, product_id, product_name, category, price, wire_time AS last_updated
FROM complete_polled_rows
WHERE mark IS NULL OR complete_polled_rows.last_updated > mark
