-- uses: complete_polled_rows
SELECT poll_no, product_id, price, last_updated, coalesce(last_updated <= mark, false) AS recovered
FROM complete_polled_rows
WHERE mark IS NULL OR last_updated > mark - INTERVAL 24 HOURS
QUALIFY row_number() OVER (PARTITION BY product_id, price, last_updated ORDER BY poll_no) = 1
