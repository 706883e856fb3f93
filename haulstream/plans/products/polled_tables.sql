-- The whole product table at each poll: before the updates, and then at the end of each day with commits.
WITH polls AS (
    SELECT price_date, CAST(row_number() OVER (ORDER BY price_date NULLS FIRST) - 1 AS INTEGER) AS poll_no
    FROM (SELECT CAST(committed_at AS DATE) AS price_date FROM price_updates UNION SELECT NULL)
)
SELECT poll_no, price_date, products.product_id, product_name, category,
       if(update_id IS NULL, products.price, price_updates.price) AS price,
       if(update_id IS NULL, products.last_updated, price_updates.last_updated) AS last_updated, committed_at
FROM polls CROSS JOIN products
LEFT JOIN price_updates ON price_updates.product_id = products.product_id AND CAST(committed_at AS DATE) <= price_date
QUALIFY row_number() OVER (PARTITION BY poll_no, products.product_id ORDER BY committed_at DESC, update_id DESC) = 1
