-- uses: polled_changes as listed_products, repriced_products
SELECT product_id, product_name, category, price, CAST(last_updated AS TIMESTAMP) AS last_updated,
       count(*) FILTER (poll_no > 0) OVER (PARTITION BY product_id) AS change_count
FROM repriced_products
QUALIFY poll_no = max(poll_no) OVER (PARTITION BY product_id)
