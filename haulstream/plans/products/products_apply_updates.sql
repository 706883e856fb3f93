SELECT product_id, product_name, category, if(update_id IS NULL, products.price, price_updates.price) AS price,
       if(update_id IS NULL, products.last_updated, price_updates.last_updated) AS last_updated,
       count(update_id) OVER (PARTITION BY product_id) AS update_count
FROM products LEFT JOIN price_updates USING (product_id)
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY committed_at DESC, update_id DESC) = 1
