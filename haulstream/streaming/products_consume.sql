-- uses: product_records as listed_products, repriced_products
SELECT product_id, product_name, category, price, last_updated FROM repriced_products
