SELECT product_id, CAST(product_id AS VARCHAR) AS msg_key, product_name, category,
       price::DOUBLE::FLOAT::DOUBLE AS price,
       replace(strftime(last_updated, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS last_updated
FROM products
WHERE product_name IS NOT NULL AND category IS NOT NULL AND price IS NOT NULL AND last_updated IS NOT NULL
