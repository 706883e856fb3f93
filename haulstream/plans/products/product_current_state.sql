-- uses: product_versions as listed_products, repriced_products
SELECT *, count(*) OVER (PARTITION BY product_id) AS version_count
FROM repriced_products
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY last_updated DESC) = 1
