SELECT *, CAST(NULL AS BIGINT) AS request_id FROM products
UNION ALL
SELECT (SELECT coalesce(max(product_id), 0) FROM products) + row_number() OVER (ORDER BY requested_at, request_id),
       product_name, category, price, requested_at, request_id
FROM new_products
