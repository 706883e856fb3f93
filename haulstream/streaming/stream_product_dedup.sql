-- uses: product_records
SELECT DISTINCT product_id, product_name, category, price, last_updated FROM product_records
